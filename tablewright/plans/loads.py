"""Transformations from flat source records to rows of the normalized tables.

This module does not write any tables. Record-level functions pass extra columns through, so the
main export (``src_row``), the feeds and the streams (``feed_id``) all share the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.convert import to_bigint, to_quantity
from tablewright.functions.text import match_key, trim_text
from tablewright.operators.frames import with_columns_evaluated_once, union_all
from tablewright.operators.joins import is_broadcastable, left_join_all, lookup_join
from tablewright.operators.key_filter import KeyBloomFilter
from tablewright.operators.ordering import number_rows
from tablewright.operators.packed import explode_odd_tokens, unpack_pairs
from tablewright.operators.versions import get_last_per_key
from tablewright.plans.model import CLIENT_ROLE, POINT_SHEET, PRODUCT_RULES, ROLE_NAMES
from tablewright.runtime import materialize


def pickup_points(points: DataFrame) -> DataFrame:
    """Trim pickup points and assign ids in export order, since orders reference them by position."""
    trimmed = points.withColumns(
        {column: trim_text(column) for column in POINT_SHEET.columns}
    )
    return number_rows(trimmed, ["src_row"], "pickup_point_id").select(
        "pickup_point_id", *POINT_SHEET.columns
    )


def role_id(role_name: Column | str) -> Column:
    """Map a predefined role name to its id, or to null if the name is unknown."""
    names = F.lit([name.lower() for name in ROLE_NAMES.values()])
    return F.try_element_at(
        F.map_from_arrays(names, F.lit(list(ROLE_NAMES))), match_key(role_name)
    ).cast("bigint")


def clean_user_records(users: DataFrame) -> DataFrame:
    """Keep users with a known role, trim their fields and replace ``role_name`` with ``role_id``."""
    trimmed_columns = {
        column: trim_text(column) for column in ("full_name", "login", "password")
    }
    valid_users = with_columns_evaluated_once(
        users, {"role_id": role_id("role_name")}
    ).filter(F.isnotnull("role_id"))
    return valid_users.withColumns(trimmed_columns).drop("role_name")


def assign_user_ids(users: DataFrame) -> DataFrame:
    """Apply ``clean_user_records`` and assign a ``user_id`` in export order."""
    return number_rows(clean_user_records(users), ["src_row"], "user_id")


def get_clients(users: DataFrame) -> DataFrame:
    """Return client users with their normalized name as the ``client_key`` join key. Staff are excluded."""
    return users.filter(F.col("role_id") == CLIENT_ROLE).withColumn(
        "client_key", match_key("full_name")
    )


def _with_client_key(orders: DataFrame) -> DataFrame:
    return orders.withColumn("client_key", match_key("client_name")).drop("client_name")


def join_all_matching_clients(
    orders: DataFrame, users: DataFrame, source: DataFrame
) -> DataFrame:
    """Left join orders to clients by name: one row per match, or one row with a null ``user_id``.

    ``source`` is the flat table that ``orders`` came from, where skewed names are cheapest to detect.
    """
    clients = get_clients(users).select("client_key", "user_id")
    joined = left_join_all(
        _with_client_key(orders),
        clients,
        "client_key",
        spread_by=["src_row"],
        keys_like=_with_client_key(source),
    )
    return joined.drop("client_key")


def join_first_matching_client(
    orders: DataFrame, users: DataFrame, source: DataFrame
) -> DataFrame:
    """Like ``join_all_matching_clients``, but keep only the lowest matching ``user_id`` per order.

    ``client_matches`` holds the match count. Unmatched names are kept in ``unmatched_client``
    so they can be resolved against late-arriving accounts.
    """
    first_clients = (
        get_clients(users)
        .groupBy("client_key")
        .agg(F.min("user_id").alias("user_id"), F.count("*").alias("namesakes"))
    )
    joined = lookup_join(
        _with_client_key(orders),
        first_clients,
        "client_key",
        "left",
        spread_by=["order_id"],
        keys_like=_with_client_key(source),
    )
    return (
        joined.withColumn("client_matches", F.zeroifnull("namesakes"))
        .withColumn(
            "unmatched_client", F.when(F.isnull("user_id"), F.col("client_key"))
        )
        .drop("client_key", "namesakes")
    )


def get_keyed_products(products: DataFrame) -> DataFrame:
    """Return valid products with a non-null article, adding its lowercase form as ``article_key``."""
    return PRODUCT_RULES.accepted(products.filter(F.isnotnull("article"))).withColumn(
        "article_key", F.lower("article")
    )


def get_last_records(records: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the last record in export order and the record count as ``copies``.

    For large exports, only the keys and the potentially duplicated records are shuffled.
    """
    record_count = F.count("*").alias("copies")
    if is_broadcastable(records):
        return get_last_per_key(records, key, ["src_row"], record_count)
    duplicate_filter = KeyBloomFilter(
        records.groupBy(key).agg(record_count).filter(F.col("copies") > 1), key
    )
    unique_records = duplicate_filter.others(records).withColumn("copies", F.lit(1))
    return get_last_per_key(
        duplicate_filter.candidates(records), key, ["src_row"], record_count
    ).unionByName(unique_records)


def explode_order_items(orders: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item; ``quantity`` is null if missing or malformed."""
    items = unpack_pairs(orders, "items", "article", "quantity_text")
    return with_columns_evaluated_once(
        items,
        {"article_key": F.lower("article"), "quantity": to_quantity("quantity_text")},
    )


def with_order_id(orders: DataFrame) -> DataFrame:
    """Parse ``order_no`` into ``order_id`` and drop records where that fails. No other field is validated."""
    return with_columns_evaluated_once(
        orders, {"order_id": to_bigint("order_no")}
    ).filter(F.isnotnull("order_id"))


def get_known_articles(products: DataFrame) -> DataFrame:
    """Return the distinct ``article_key`` values of ``products``."""
    return products.select(match_key("article").alias("article_key")).distinct()


def extract_article_keys(orders: DataFrame) -> DataFrame:
    """Return an ``article_key`` for every token of ``items`` in an article position."""
    return explode_odd_tokens(orders, "items").select(
        F.lower("items").alias("article_key")
    )


def order_lines(
    orders: DataFrame, articles: DataFrame, record_id: str = "src_row"
) -> DataFrame:
    """Return order items with a valid quantity and an article in ``articles`` (see ``get_known_articles``).

    A large catalogue is compared only with the distinct ordered articles, and a Bloom filter of the unknown ones
    drops their items. The items need a second pass only if the filter's false positives are too many to broadcast.
    """

    def join_on_article(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            left, right, "article_key", how, spread_by=[record_id, "pair_no"]
        )

    items = (
        explode_order_items(orders)
        .filter(F.isnotnull("quantity"))
        .drop("quantity_text")
    )
    if is_broadcastable(articles):
        return join_on_article(items, articles, "left_semi")
    catalogue = articles.select("article_key", F.lit(True).alias("_known"))
    flagged_keys = (
        union_all([extract_article_keys(orders), catalogue])
        .groupBy("article_key")
        .agg(F.max("_known").alias("_known"))
    )
    unknown_filter = KeyBloomFilter(
        flagged_keys.filter(F.isnull("_known")), "article_key"
    )
    false_positives = materialize(unknown_filter.candidates(catalogue).distinct())
    if is_broadcastable(false_positives):
        return unknown_filter.others(
            join_on_article(items, false_positives, "left"), spared=F.col("_known")
        ).drop("_known")
    return join_on_article(
        materialize(unknown_filter.candidates(items)), false_positives, "left_semi"
    ).unionByName(unknown_filter.others(items))
