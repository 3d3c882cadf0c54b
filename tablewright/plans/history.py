"""Temporal analysis of feeds: price history, point-in-time pricing and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.convert import MICROS_PER_SECOND, floor_div
from tablewright.operators.frames import union_all
from tablewright.operators.ordering import with_exclusive_prefix_max
from tablewright.operators.versions import (
    build_change_history,
    get_first_per_key,
    join_as_of,
)
from tablewright.plans import loads
from tablewright.plans.model import FEED_VERSION, ORDER_RULES

_PRICE_COLUMNS = ("price", "current_discount")


def build_price_history(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each article's price and discount.

    The main export provides the initial version, with a null ``valid_from``. If an article has
    several records with the same timestamp, the last one written is kept.
    """
    records = (
        union_all([loads.get_keyed_products(products), loads.get_keyed_products(feed)])
        .groupBy("article_key", "exported_at")
        .agg(
            *(
                F.max_by(column, F.coalesce("feed_id", "src_row")).alias(column)
                for column in _PRICE_COLUMNS
            )
        )
    )
    return build_change_history(records, "article_key", "exported_at", _PRICE_COLUMNS)


def lines_priced_as_of(order_feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return the lines of each order's first valid record, priced as of its export time."""
    valid = ORDER_RULES.accepted(order_feed).select("order_id", "items", *FEED_VERSION)
    articles = history.filter(F.col("version_no") == 1).select("article_key")
    lines = loads.order_lines(
        get_first_per_key(valid, "order_id", FEED_VERSION), articles, "order_id"
    )
    lines = lines.select(
        "order_id", "pair_no", "article_key", "quantity", "exported_at"
    )
    priced_lines = join_as_of(
        lines,
        history.drop("valid_to"),
        "article_key",
        "exported_at",
        ["order_id", "pair_no"],
    )
    return priced_lines.drop("exported_at")


def find_late_arrivals(feed: DataFrame, min_lag_seconds: int = 3600) -> DataFrame:
    """Return the records exported at least ``min_lag_seconds`` before a record that arrived earlier."""
    records = feed.select("feed_id", "exported_at").distinct()
    exported_micros = F.unix_micros("exported_at")
    return (
        with_exclusive_prefix_max(records, ["feed_id"], exported_micros, "newest")
        .select(
            "feed_id",
            "exported_at",
            floor_div(F.col("newest") - exported_micros, MICROS_PER_SECOND).alias(
                "lag_seconds"
            ),
        )
        .filter(F.col("lag_seconds") >= min_lag_seconds)
    )
