"""Column expressions shared by the jobs. All are native Spark expressions."""

from tidemark.functions.strings import (
    java_split, jvm_string_hash, trim_control, utf16_length,
)
from tidemark.functions.render import render_event, render_millis
from tidemark.functions.numeric import exact_int_mean
