"""Session-level helpers: shared scratch space, lineage truncation and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablewright.files import TemporaryFolder

Result = TypeVar("Result")

# Stored rows can expand to twenty times their compressed size when a task sorts or aggregates them.
INPUT_BYTES_PER_TASK = 8 << 20
_MAX_TASKS = 50_000
# Spark reports Long.MaxValue for a source whose size it cannot estimate.
_UNKNOWN_BYTES = (1 << 63) - 1

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until its scope or Spark ends."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), label)
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they don't accumulate in long-lived sessions."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, using Zstandard unless the session configures a codec."""
    rows.write.parquet(
        path,
        compression=rows.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", "zstd"
        ),
    )


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, using ``read_session`` if given.

    The materialized copy survives executor loss, freezes partition-dependent values, and
    gives the optimizer accurate size statistics and column pruning.
    """
    spark = read_session or rows.sparkSession
    path = f"{scratch_dir(spark, 'step')}/rows"
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without executing the query."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def estimate_partitions(*dfs: DataFrame, growth: float = 1) -> int:
    """Estimate a partition count for ``growth`` times the source size of ``dfs``, at least ``get_shuffle_partitions``."""
    total_bytes = 0
    for df in dfs:
        sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = (
            int(str(sources.apply(index).stats().sizeInBytes()))
            for index in range(sources.size())
        )
        total_bytes += sum(size for size in sizes if size < _UNKNOWN_BYTES)
    return max(
        get_shuffle_partitions(dfs[0].sparkSession),
        min(int(total_bytes * growth / INPUT_BYTES_PER_TASK), _MAX_TASKS),
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` if they need more partitions than a shuffle would provide.

    Use before a join or aggregation so that more input produces more partitions rather than larger ones.
    """
    num_partitions = num_partitions or estimate_partitions(rows)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Cache a result across threads: the first caller computes it while the others block."""
    lock, cached_compute = Lock(), cache(compute)

    def wrapper() -> Result:
        with lock:
            return cached_compute()

    return wrapper


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all of them to finish before raising any failure."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
