"""Replay stored data through a drop folder to backfill a stream or test restart recovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright import files
from tablewright.runtime import scratch_dir
from tablewright.sources.line_archive import restore_files

DELIVERIES = 2


class DropFolder:
    """A stream input directory that receives pending deliveries from ``outbox``, one subdirectory each."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        root = scratch_dir(spark, "replay")
        self.outbox = f"{root}/outbox"
        self.path = f"{root}/delivered"
        files.make_folder(spark, self.path)

    @classmethod
    def of_feed(cls, feed_df: DataFrame) -> DropFolder:
        """Split rows round-robin across deliveries, so a record's duplicates and versions arrive separately."""
        folder = cls(feed_df.sparkSession)
        deliveries_df = feed_df.withColumn(
            "delivery", F.monotonically_increasing_id() % DELIVERIES
        )
        deliveries_df.write.partitionBy("delivery").parquet(folder.outbox)
        return folder

    @classmethod
    def of_archive(cls, archive_df: DataFrame) -> DropFolder:
        """Hash-partition archived CSV files across deliveries by name, keeping each file intact."""
        folder = cls(archive_df.sparkSession)
        deliveries_df = archive_df.withColumn(
            "delivery", F.pmod(F.xxhash64("file_name"), F.lit(DELIVERIES))
        )
        restore_files(deliveries_df, folder.outbox, subfolders=["delivery"])
        return folder

    def deliver(self, remaining_deliveries: int) -> None:
        pending = [
            name
            for name in files.list_names(self._spark, self.outbox)
            if not name.startswith("_")
        ]
        for name in pending[::remaining_deliveries]:
            files.move(self._spark, f"{self.outbox}/{name}", f"{self.path}/{name}")


def replay(start_query: Callable[[], StreamingQuery], *folders: DropFolder) -> None:
    """Replay all deliveries. The stream stops after each one and restarts from its checkpoint."""
    for remaining_deliveries in range(DELIVERIES, 0, -1):
        for folder in folders:
            folder.deliver(remaining_deliveries)
        start_query().awaitTermination()
