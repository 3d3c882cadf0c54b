"""Control totals for reconciling the migrated tables with the source export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.convert import format_month, to_bigint, to_date
from tablewright.functions.text import match_key
from tablewright.operators.frames import create_literal_df, union_all
from tablewright.operators.joins import lookup_join, repartitioned_join
from tablewright.plans import loads
from tablewright.plans.model import (
    ORDER_RULES,
    ORDER_SHEET,
    POINT_SHEET,
    PRODUCT_RULES,
    PRODUCT_SHEET,
    USER_SHEET,
)
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse


def _combine_totals(totals: Iterable[DataFrame], key: str) -> DataFrame:
    """Union ``totals`` and sum each measure by ``key``, defaulting missing measures to 0."""
    combined = union_all(totals)
    measures = [column for column in combined.columns if column != key]
    return combined.groupBy(key).agg(
        *(F.zeroifnull(F.sum(column)).alias(column) for column in measures)
    )


def _expected_record_totals(
    staging: Staging, orders: DataFrame, *group_by: str
) -> DataFrame:
    """Compute expected load counts for validated ``orders``, aggregating by name before joining to clients."""
    client_counts = (
        loads.get_clients(loads.clean_user_records(staging.rows(USER_SHEET)))
        .groupBy("client_key")
        .count()
    )
    order_counts = orders.groupBy(
        *group_by, match_key("client_name").alias("client_key")
    ).agg(
        F.count("*").alias("staged"), F.count_if(F.isnull("reason")).alias("accepted")
    )
    loaded_count = F.col("accepted") * F.coalesce("count", F.lit(1))
    joined = repartitioned_join(order_counts, client_counts, ["client_key"], "left")
    return joined.select(*group_by, "staged", "accepted", loaded_count.alias("loaded"))


def _expected_entry_totals(
    staging: Staging, orders: DataFrame, *group_by: str
) -> DataFrame:
    """Return one row per item in ``orders``, with its ``quantity`` and a ``loads`` flag marking loadable items."""
    items = loads.explode_order_items(
        orders.select(
            *group_by, "src_row", "items", to_bigint("order_no").alias("order_id")
        )
    )
    articles = loads.get_known_articles(
        PRODUCT_RULES.accepted(staging.rows(PRODUCT_SHEET))
    ).withColumn("known", F.lit(True))
    item_keys = loads.extract_article_keys(staging.rows(ORDER_SHEET))
    joined = lookup_join(
        items,
        articles,
        "article_key",
        "left",
        spread_by=["src_row", "pair_no"],
        keys_like=item_keys,
    )
    return joined.withColumn(
        "loads",
        F.isnotnull("order_id") & F.isnotnull("quantity") & F.isnotnull("known"),
    )


def load_balance(staging: Staging, warehouse: Warehouse | None = None) -> DataFrame:
    """Count input, rejected, extra and loaded rows per table, in one pass over records and one over order items.

    If ``warehouse`` is given, loaded counts come from its tables, and a correct load satisfies
    ``loaded_count = input_count - rejected_count + extra_count``.
    """

    def select_counts(
        table: str,
        df: DataFrame,
        inputs: Column,
        accepted: Column,
        loaded: Column | None = None,
    ) -> DataFrame:
        loaded = accepted if loaded is None else loaded
        counts = df.select(
            F.lit(table), inputs, inputs - accepted, loaded - accepted, loaded
        )
        return counts.toDF(
            "table_name", "input_count", "rejected_count", "extra_count", "loaded_count"
        )

    one, orders = F.lit(1), staging.rows(ORDER_SHEET)
    client_totals = _expected_record_totals(staging, ORDER_RULES.judged(orders))
    count_specs = {
        "pickup_points": (staging.rows(POINT_SHEET), one, one),
        "users": (
            staging.rows(USER_SHEET),
            one,
            loads.role_id("role_name").isNotNull().cast("int"),
        ),
        "products": (
            PRODUCT_RULES.judged(staging.rows(PRODUCT_SHEET)),
            one,
            F.isnull("reason").cast("int"),
        ),
        "sales_orders": (
            client_totals,
            F.col("staged"),
            F.col("accepted"),
            F.col("loaded"),
        ),
        "order_lines": (
            _expected_entry_totals(staging, orders),
            one,
            F.col("loads").cast("int"),
        ),
    }
    totals = [select_counts(table, *spec) for table, spec in count_specs.items()]
    totals.append(
        create_literal_df(
            orders.sparkSession,
            [(table,) for table in count_specs],
            {"table_name": "string"},
        )
    )
    if warehouse:
        totals = [df.drop("loaded_count") for df in totals]
        totals.append(
            warehouse.row_counts(count_specs).toDF("table_name", "loaded_count")
        )
    return _combine_totals(totals, "table_name")


def monthly_totals(staging: Staging, warehouse: Warehouse | None = None) -> DataFrame:
    """Compare staged orders and quantities per month with the expected load, or with ``warehouse`` if given.

    ``stranded_quantity`` is the quantity on loaded order lines whose order was rejected.
    """
    month, quantity = "order_month", F.col("quantity")
    validated = ORDER_RULES.judged(staging.rows(ORDER_SHEET))
    orders = validated.withColumns(
        {month: format_month(to_date("order_date")), "dropped": F.isnotnull("reason")}
    )
    order_counts = _expected_record_totals(staging, orders, month).select(
        month, "staged", "loaded"
    )
    order_counts = order_counts.toDF(month, "staged_orders", "loaded_orders")
    measures = {
        "loaded_quantity": F.when(F.col("loads"), quantity),
        "stranded_quantity": F.when(F.col("loads") & F.col("dropped"), quantity),
    }
    items = _expected_entry_totals(staging, orders, month, "dropped").withColumns(
        {"staged_quantity": quantity} | measures
    )
    if not warehouse:
        return _combine_totals(
            [order_counts, items.select(month, "staged_quantity", *measures)], month
        )
    quantities = (
        warehouse.read("order_lines")
        .groupBy("src_row")
        .agg(F.sum(quantity).alias("quantity"))
    )
    totals = [
        order_counts.drop("loaded_orders"),
        warehouse.read("sales_orders").select(
            format_month("order_date").alias(month), F.lit(1).alias("loaded_orders")
        ),
        items.select(month, "staged_quantity"),
        quantities.join(orders, "src_row")
        .withColumn("loads", F.lit(True))
        .withColumns(measures)
        .select(month, *measures),
    ]
    return _combine_totals(totals, month)
