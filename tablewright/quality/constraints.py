"""Find loaded rows that would violate a database's unique, foreign key or check constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.frames import union_all
from tablewright.plans.model import PARENTS, TABLE_KEYS
from tablewright.plans.shop import Shop
from tablewright.sources.warehouse import Warehouse


def duplicate_keys(shop: Shop) -> DataFrame:
    """Return each table's duplicate keys, with the number of staging rows that produced them."""
    order_id = F.col("order_id").cast("string")
    keys = {
        "users": F.lower("login"),
        "products": F.lower("article"),
        "sales_orders": order_id,
        "order_lines": F.concat(order_id, F.lit("/"), F.lower("article")),
    }
    key_values = union_all(
        shop.read(name).select(
            F.lit(name).alias("table_name"), key.alias("key_value"), "src_row"
        )
        for name, key in keys.items()
    )
    return (
        key_values.groupBy("table_name", "key_value")
        .agg(
            F.count("key_value").alias("row_count"),
            F.count_distinct("src_row").alias("source_rows"),
            F.min("src_row").alias("first_src_row"),
        )
        .filter(F.col("row_count") > 1)
    )


def orphans(shop: Shop) -> DataFrame:
    """Return missing pickup points referenced by orders, and missing orders referenced by order lines."""
    orphan_candidates = shop.doubtful()

    def find_missing_parents(child: str, key: str, parent_df: DataFrame) -> DataFrame:
        return (
            orphan_candidates.read(child)
            .filter(F.isnotnull(key))
            .groupBy(key)
            .agg(
                F.count("*").alias("row_count"), F.min("src_row").alias("first_src_row")
            )
            .join(parent_df, key, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.col(key).alias("missing_id"),
                "row_count",
                "first_src_row",
            )
        )

    missing_points = find_missing_parents(
        "sales_orders", "pickup_point_id", shop.read("pickup_points")
    )
    return missing_points.unionByName(
        find_missing_parents("order_lines", "order_id", shop.order_ids())
    )


def check_referential_integrity(warehouse: Warehouse) -> DataFrame:
    """Count the referencing and orphaned rows for each foreign key in the warehouse."""

    def check_foreign_key(child: str, parent: str) -> DataFrame:
        column = TABLE_KEYS[parent]
        join_key = (F.lower(column) if column == "article" else F.col(column)).alias(
            "key"
        )
        child_counts = (
            warehouse.read(child).filter(F.isnotnull(column)).groupBy(join_key).count()
        )
        parent_keys = (
            warehouse.read(parent)
            .select(join_key, F.lit(True).alias("is_known"))
            .distinct()
        )
        return child_counts.join(parent_keys, "key", "left").agg(
            F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(parent).alias("parent_table"),
            F.zeroifnull(F.sum("count")).alias("referring_rows"),
            F.zeroifnull(F.sum(F.when(F.isnull("is_known"), F.col("count")))).alias(
                "broken_rows"
            ),
        )

    return union_all(
        check_foreign_key(child, parent)
        for child, parents in PARENTS.items()
        for parent in parents
    )


def _find_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    violated_rules = F.array(
        *(F.when(condition, rule) for rule, condition in rules.items())
    )
    return df.select(F.explode(violated_rules).alias("rule"), "src_row").filter(
        F.isnotnull("rule")
    )


def find_range_violations(
    products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find loaded records that violate a range rule. The loads themselves do not validate ranges."""
    product_rules = {
        "negative_price": F.col("price") < 0,
        "discount_out_of_range": ~F.col("current_discount").between(0, 100),
        "negative_stock": F.col("quantity_in_stock") < 0,
    }
    violations = [
        _find_violations(products, product_rules),
        _find_violations(
            orders,
            {"delivery_before_order": F.col("delivery_date") < F.col("order_date")},
        ).distinct(),
        _find_violations(lines, {"quantity_not_positive": F.col("quantity") <= 0}),
    ]
    return (
        union_all(violations)
        .groupBy("rule", "src_row")
        .agg(F.count("*").alias("violations"))
    )
