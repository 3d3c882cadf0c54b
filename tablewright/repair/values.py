"""Detect values that load incorrectly or not at all: shifted item lists and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.convert import to_int, to_quantity
from tablewright.operators.joins import lookup_join
from tablewright.operators.medians import compute_medians
from tablewright.operators.packed import explode_tokens
from tablewright.plans import loads
from tablewright.runtime import materialize


def recover_shifted_lines(orders: DataFrame, articles: DataFrame) -> DataFrame:
    """Recover order lines missed by positional pairing: a known article at an even position, then a quantity."""
    tokens = explode_tokens(
        loads.with_order_id(orders).select("src_row", "order_id", "items"), "items"
    )
    candidates = (
        tokens.filter((F.col("token_no") % 2 == 0) & to_quantity("token").isNull())
        .withColumns(
            {"article_key": F.lower("token"), "quantity": to_int("next_token")}
        )
        .filter(F.isnotnull("quantity"))
    )
    matched = lookup_join(
        candidates,
        articles,
        "article_key",
        "left_semi",
        spread_by=["src_row", "token_no"],
    )
    return matched.select(
        "src_row", "token_no", "order_id", F.col("token").alias("article"), "quantity"
    )


def find_price_outliers(
    products: DataFrame, factor: int = 10, min_products: int = 5
) -> DataFrame:
    """Find positive prices more than ``factor`` times higher or lower than their category's median."""
    priced_products = materialize(
        products.select("src_row", "article", "category_name", "price").filter(
            F.col("price") > 0
        )
    )
    category_medians = materialize(
        compute_medians(priced_products, "category_name", "price").filter(
            F.col("value_count") >= min_products
        )
    )
    price, median = F.col("price"), F.col("median")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(
            priced_products, category_medians, "category_name", spread_by=["src_row"]
        )
        .select(
            *priced_products.columns,
            median.alias("median_price"),
            direction.alias("direction"),
        )
        .filter(F.isnotnull("direction"))
    )
