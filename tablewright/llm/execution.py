"""Execution helpers for corpus jobs: code distribution, repartitioning and checkpointing."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tablewright import files
from tablewright.runtime import estimate_size_bytes, materialize, scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 3 << 20
_SMALL_TABLE_BYTES_PER_CORE = 3 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and lower the Arrow batch size unless it is already set.

    By default Spark sends up to 64 MB of text per batch. Each task holds several copies of its batch
    off-heap, where executor memory is most limited, and that memory is retained for reuse.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _DEFAULT_BATCH_BYTES)
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    # A package imported from an archive was submitted with --py-files, so the executors already have it.
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    # Executors added later also fetch the archive, so it must outlive any scratch scope.
    staging_dir = Context().run(scratch_dir, spark, "code")
    path = f"{staging_dir}/{staging_dir.rpartition('/')[2]}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame so small that only one or two tasks would read it. Larger ones are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as the query ends.

    Shuffle files are as large as the corpus itself, and would otherwise stay on the executors' disks
    until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, delete the resulting shuffle files, and read it back."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)
