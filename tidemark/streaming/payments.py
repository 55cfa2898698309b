"""Reconciliation of payments on streams, with typed state and event-time timers per order.

Of each side, the record with the smallest time counts, in whatever order the
copies arrive. Once the watermark has passed a time, no earlier record can
come any more, so each decision is taken when the wait behind it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_STATE = "app_ts_ms long, provider_ts_ms long, app_done boolean, provider_done boolean"
_RESULT = "order_id string, outcome string, app_ts_ms long, provider_ts_ms long"
_Outcome = Row("order_id", "outcome", "app_ts_ms", "provider_ts_ms")


class _Reconciler(StatefulProcessor):
    def __init__(self, app_wait_ms: int, provider_wait_ms: int, repeats_ms: int) -> None:
        self.app_wait, self.provider_wait, self.repeats = app_wait_ms, provider_wait_ms, repeats_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.order = handle.getValueState("order", _STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        app, provider, app_done, provider_done = self.order.get() if self.order.exists() else (None, None, False, False)
        for row in rows:
            if row.from_app and not app_done and (app is None or row.ts_ms < app):
                app = row.ts_ms
                self.handle.registerTimer(app + self.app_wait)
            if not row.from_app and not provider_done and (provider is None or row.ts_ms < provider):
                provider = row.ts_ms
                self.handle.registerTimer(provider + self.provider_wait)
        self.order.update((app, provider, app_done, provider_done))
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        if not self.order.exists():
            return
        now = expiredTimerInfo.getExpiryTimeInMs()
        app, provider, app_done, provider_done = self.order.get()
        match = (app is not None and provider is not None
                 and app - self.provider_wait <= provider <= app + self.app_wait)
        ended = False
        if app is not None and not app_done and app + self.app_wait <= now:
            app_done = ended = True
            yield _Outcome(key[0], "matched" if match else "provider_missing", app, provider if match else None)
        if provider is not None and not provider_done and provider + self.provider_wait <= now:
            provider_done = ended = True
            if not match:
                yield _Outcome(key[0], "app_missing", None, provider)
        if ended:
            self.order.update((app, provider, app_done, provider_done))
            self.handle.registerTimer(max(app or provider, provider or app) + self.repeats)
        elif max(app or provider, provider or app) + self.repeats <= now:
            self.order.clear()


def use_rocksdb(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB, which timers need."""
    spark.conf.set(STATE_STORE_KEY, ROCKSDB_STORE)


def reconcile_payments(app: DataFrame, provider: DataFrame, app_wait_ms: int = 5_000,
                       provider_wait_ms: int = 0, *, delay: str, repeats_ms: int = 3_600_000) -> DataFrame:
    """Match app and provider payments on streams; each order is reported when its wait ends.

    A provider record in ``[app - provider_wait, app + app_wait]`` matches;
    otherwise the app record is reported ``provider_missing`` and the provider
    record ``app_missing``. Rows are late when they are more than ``delay``
    behind the slower of the two streams. An order is remembered until
    ``repeats_ms`` after its record; a copy that comes even later counts anew.
    """
    use_rocksdb(app.sparkSession)

    def side(df: DataFrame, from_app: bool) -> DataFrame:
        return (df.withColumn("et", F.timestamp_millis("ts_ms")).withWatermark("et", delay)
                .select("order_id", "ts_ms", F.lit(from_app).alias("from_app"), "et"))

    return (side(app, True).unionByName(side(provider, False)).groupBy("order_id")
            .transformWithState(_Reconciler(app_wait_ms, provider_wait_ms, repeats_ms), _RESULT,
                                outputMode="append", timeMode="eventTime"))
