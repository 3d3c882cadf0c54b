"""Write a stream to a warehouse with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tablewright.runtime import (
    materialize,
    is_local_mode,
    scratch_scope,
    get_shuffle_partitions,
)
from tablewright.sources.warehouse import Table, Warehouse

BATCH_SIZE_SETTING = "spark.tablewright.stream.maxBytesPerBatch"

_DEFAULT_BATCH_BYTES = 8 << 30
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch, which Spark replays if the query stopped before committing it to the checkpoint.

    For idempotency, each write is committed with ``label`` and skipped if the table already has that label.
    """

    rows: DataFrame
    warehouse: Warehouse
    stream: str
    number: int

    @property
    def label(self) -> dict[str, int]:
        return {f"{self.stream}_batch": self.number}

    def is_applied_to(self, table: Table) -> bool:
        return self.label.items() <= self.warehouse.labels(table.name).items()

    def append(self, table: Table, rows: DataFrame, **labels) -> None:
        if not self.is_applied_to(table):
            self.warehouse.append(table, rows, **self.label, **labels)


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store settings. A stream started in this context copies the session config.

    Lateness has no known bound, so state is never evicted and must be able to grow beyond the heap.
    Every state partition commits in every batch, so local mode caps partitions at the number of cores.
    """
    prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    with _STREAM_START_LOCK:
        settings = {
            name: spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }
        if is_local_mode(spark):
            cores = spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(
                min(get_shuffle_partitions(spark), cores)
            )
        previous = {name: spark.conf.get(name, None) for name in settings}
        _apply_settings(spark, settings)
        try:
            yield
        finally:
            _apply_settings(spark, previous)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a landing folder reader that accepts files of any age; by default Spark skips those over a week old.

    A backlog is processed in size-limited batches, which also caps the input to a single task
    when one record is redelivered many times.
    """
    max_batch_bytes = spark.conf.get(BATCH_SIZE_SETTING, str(_DEFAULT_BATCH_BYTES))
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=max_batch_bytes
    )


def start_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[Batch], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    has_state: bool = True,
) -> StreamingQuery:
    """Start or resume the stream ``name`` and pass each micro-batch to ``handler``.

    With a ``trigger_interval`` such as ``"1 minute"``, the stream keeps running; otherwise it stops after
    processing all available data. Its checkpoint is stored in the warehouse alongside the output tables.
    State must be updated only once per batch, so stateful batches are materialized before calling ``handler``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                Batch(
                    materialize(batch_df, warehouse.spark) if has_state else batch_df,
                    warehouse,
                    name,
                    batch_id,
                )
            )

    writer = (
        rows.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    with _state_settings(rows.sparkSession):
        return writer.start()
