"""Writers to files and external stores, batch and streaming.

External clients (key-value store, search index, delivery targets) are
supplied by the caller as picklable factories; they are created once per
task on the executors, used for the task's rows and closed at its end.
"""
