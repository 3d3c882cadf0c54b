"""Reports on sales volume and order value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.convert import format_month
from tablewright.operators.cooccurrence import find_frequent_pairs
from tablewright.operators.frames import create_literal_df, union_all
from tablewright.operators.joins import lookup_join, join_lookups
from tablewright.plans.model import POINT_SHEET
from tablewright.plans.shop import Shop
from tablewright.runtime import repartition_by_keys, estimate_partitions

AMOUNT = "decimal(38,2)"

# Lowercase statuses of orders that have not shipped yet: "placed" and "being packed".
OPEN_STATUSES = ("оформлен", "собирается")

_PRICE_COLUMNS = ("price", "current_discount")


def net_amount() -> Column:
    """Return the line amount after discount, computed exactly and then rounded to two decimal places."""
    percent_due = (100 - F.zeroifnull("current_discount").cast("bigint")).cast(
        "decimal(10,0)"
    )
    # Dividing by 100 would give a decimal type with too few integer digits for the largest values.
    return F.round(
        F.col("quantity") * F.col("price") * percent_due * F.expr("0.01BD"), 2
    ).cast(AMOUNT)


def build_line_facts(shop: Shop) -> DataFrame:
    """Build a denormalized fact table with one row per order line, including its price and dimension names."""
    order_columns = ["order_date", "status_name", "user_id"]
    dimension_columns = ["category_name", "manufacturer_name", "supplier_name"]
    shop = shop.settled(*order_columns, "pickup_point_id")
    lines = lookup_join(
        shop.lines(
            [*order_columns, "pickup_point_id"], [*dimension_columns, *_PRICE_COLUMNS]
        ),
        shop.read("pickup_points").select("pickup_point_id", "city"),
        "pickup_point_id",
        "left",
        spread_by=["order_id", "pair_no"],
        keys_like=shop.orders("pickup_point_id"),
    )
    measures = ["quantity", "price", net_amount().alias("net_amount")]
    return lines.select(
        "order_id",
        "pair_no",
        *order_columns,
        "city",
        "article_key",
        *dimension_columns,
        *measures,
    )


def order_totals(shop: Shop) -> DataFrame:
    """Return every order with its client, pickup address, and gross and net amounts."""
    measures = {
        "line_count": F.count("*"),
        "unpriced_lines": F.count_if(F.isnull("price")),
        "total_quantity": F.sum("quantity"),
        "gross_amount": F.sum(F.col("quantity") * F.col("price")).cast(AMOUNT),
        "net_amount": F.sum(net_amount()),
    }
    shop = shop.settled("user_id", "pickup_point_id")
    lines = shop.lines(product_columns=_PRICE_COLUMNS)
    address = F.when(
        F.coalesce(*POINT_SHEET.columns).isNotNull(),
        F.concat_ws(", ", *POINT_SHEET.columns),
    )
    lookups = {
        "user_id": shop.read("users").select(
            "user_id", F.col("full_name").alias("client_name")
        ),
        "pickup_point_id": shop.read("pickup_points").select(
            "pickup_point_id", address.alias("pickup_address")
        ),
    }
    orders = join_lookups(
        shop.orders(*lookups), lookups, "left", spread_by=["order_id"]
    )
    num_partitions = estimate_partitions(lines, orders)
    by_order = repartition_by_keys(lines, ["order_id"], num_partitions).groupBy(
        "order_id"
    )
    totals = by_order.agg(*(measure.alias(name) for name, measure in measures.items()))
    return (
        repartition_by_keys(orders, ["order_id"], num_partitions)
        .join(totals, "order_id", "left")
        .select(
            "order_id",
            "client_name",
            "pickup_address",
            *(F.zeroifnull(name).alias(name) for name in measures),
        )
    )


def category_month_rollup(shop: Shop) -> DataFrame:
    """Aggregate orders, quantity and net amount by category and month, with subtotals for each and a grand total."""
    group_columns = ["category_name", "order_month"]
    measures = {
        "order_count": F.count("order_id"),
        "total_quantity": F.sum("quantity"),
        "net_amount": F.sum("net_amount"),
    }
    lines = (
        shop.lines(["order_date"], ["category_name", *_PRICE_COLUMNS])
        .withColumns(
            {"order_month": format_month("order_date"), "net_amount": net_amount()}
        )
        .select("order_id", *group_columns, "quantity", "net_amount")
    )
    # Each order belongs to one month, so distinct counts are additive across months but not across categories.
    subtotals = (
        repartition_by_keys(lines, ["order_id"])
        .withColumn("category_name", F.explode(F.array("category_name", F.lit(None))))
        .groupBy("order_id", *group_columns)
        .agg(
            F.sum("quantity").alias("quantity"), F.sum("net_amount").alias("net_amount")
        )
        .groupBy(*group_columns)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn("order_month", F.explode(F.array("order_month", F.lit(None))))
    )
    level = (
        F.when(
            F.isnotnull("category_name") & F.isnotnull("order_month"), "category_month"
        )
        .when(F.isnotnull("category_name"), "category")
        .when(F.isnotnull("order_month"), "month")
        .otherwise("total")
    )
    zero_total = create_literal_df(
        subtotals.sparkSession, [(0,)], {"order_count": "bigint"}
    )
    return (
        union_all([subtotals, zero_total])
        .groupBy(level.alias("level"), *group_columns)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
    )


def _aggregate_demand(
    lines: DataFrame, quantity_alias: str, order_count_alias: str
) -> DataFrame:
    keys = ["article_key", "order_id"]
    per_order = (
        repartition_by_keys(lines, keys)
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("quantity"))
    )
    return per_order.groupBy("article_key").agg(
        F.sum("quantity").alias(quantity_alias),
        F.count("order_id").alias(order_count_alias),
    )


def find_top_products(shop: Shop, top_n: int = 3) -> DataFrame:
    """Find each category's top products by quantity ordered. Each task keeps its local top N before the shuffle."""
    rank_window = Window.partitionBy("category_name").orderBy(
        F.desc("total_quantity"), "article_key"
    )
    return (
        _aggregate_demand(shop.lines(), "total_quantity", "order_count")
        .join(shop.catalogue("category_name", "title"), "article_key")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "category_name",
            "rank_no",
            "article_key",
            "title",
            "total_quantity",
            "order_count",
        )
    )


def stock_shortfall(shop: Shop) -> DataFrame:
    """Find products whose stock doesn't cover the open orders, with the supplier to reorder from."""
    is_open = F.lower("status_name").isin(*OPEN_STATUSES) & (F.col("quantity") > 0)
    return (
        shop.catalogue("supplier_name", "quantity_in_stock")
        .join(
            _aggregate_demand(
                shop.lines(["status_name"]).filter(is_open),
                "open_quantity",
                "open_orders",
            ),
            "article_key",
        )
        .withColumn(
            "shortfall",
            F.col("open_quantity") - F.greatest("quantity_in_stock", F.lit(0)),
        )
        .filter(F.col("shortfall") > 0)
    )


def find_bought_together(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Find article pairs that co-occur in at least ``min_orders`` orders.

    A lift above 1 means the pair occurs more often than expected by chance.
    """
    purchases = (
        shop.read("order_lines")
        .filter(F.col("quantity") > 0)
        .withColumn("article", F.lower("article"))
    )
    pairs = find_frequent_pairs(purchases, "order_id", "article", min_orders)
    return pairs.toDF(
        "article_a", "article_b", "both_orders", "a_orders", "b_orders", "lift"
    )
