"""Jobs that replay stored feeds and files through streaming queries, with a stop and restart midway."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.jobs.workspace import PRODUCT_TABLES, Workspace
from tablewright.operators.lookups import get_next_id
from tablewright.plans.model import MANUFACTURER, ORDER_SHEET, PRODUCT_SHEET, USER_SHEET
from tablewright.sources.sheets import Sheet
from tablewright.streaming import feeds
from tablewright.streaming.csv_files import stage_arriving_files
from tablewright.streaming.replay import DropFolder, replay


def _replay_feeds(
    job: Workspace, start: Callable[..., StreamingQuery], *sheets: Sheet
) -> None:
    """Replay the sheets' feeds to completion, calling ``start`` with their streams and the warehouse."""
    folders = [DropFolder.of_feed(job.staging.feed(sheet)) for sheet in sheets]
    streams = [
        feeds.read_feed(job.spark, sheet, folder.path)
        for sheet, folder in zip(sheets, folders)
    ]
    replay(lambda: start(*streams, job.warehouse), *folders)


def stream_import_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a drop folder and stage each order file exactly once as it arrives."""
    job = Workspace(spark, data_dir)
    folder = DropFolder.of_archive(job.archive(ORDER_SHEET))
    replay(
        lambda: stage_arriving_files(folder.path, ORDER_SHEET, job.warehouse), folder
    )
    return job.warehouse.read(ORDER_SHEET.table).select(
        "file_name", *ORDER_SHEET.columns
    )


def stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack incoming order records into an order line log, validated against the migrated catalogue."""
    job = Workspace(spark, data_dir)
    job.load(*PRODUCT_TABLES)
    _replay_feeds(job, feeds.log_order_lines, ORDER_SHEET)
    return job.warehouse.read(feeds.LINE_LOG.name)


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's current state from a stream with late and duplicate records."""
    job = Workspace(spark, data_dir)
    _replay_feeds(job, feeds.track_current_orders, ORDER_SHEET)
    return job.warehouse.read(feeds.CURRENT_ORDERS.name)


def stream_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each incoming product's manufacturer to a stable surrogate key."""
    job = Workspace(spark, data_dir)
    first_new_id = get_next_id(
        job.load(MANUFACTURER.table).read(MANUFACTURER.table), MANUFACTURER.id
    )
    _replay_feeds(job, partial(feeds.assign_lookup_keys, MANUFACTURER), PRODUCT_SHEET)
    resolved = job.warehouse.read(feeds.resolved_keys_table(MANUFACTURER).name)
    return resolved.withColumn("is_new", F.col(MANUFACTURER.id) >= first_new_id)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the number of accepted, rejected and duplicate order records per export date."""
    job = Workspace(spark, data_dir)
    _replay_feeds(job, feeds.monitor_order_feed, ORDER_SHEET)
    return job.warehouse.read(feeds.FEED_QUALITY.name)


def stream_match_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order stream to the user account stream, regardless of which record arrives first."""
    job = Workspace(spark, data_dir)
    start_query = partial(
        feeds.match_new_clients, orders_like=job.staging.feed(ORDER_SHEET)
    )
    _replay_feeds(job, start_query, ORDER_SHEET, USER_SHEET)
    return job.warehouse.read(feeds.CLIENT_MATCHES.name)
