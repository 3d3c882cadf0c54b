"""Reports on delivery lead times by pickup point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.medians import compute_histogram_medians
from tablewright.plans.shop import Shop
from tablewright.runtime import materialize


def compute_lead_times(shop: Shop) -> DataFrame:
    """Compute each pickup point's order count and lead time statistics in days, ignoring negative lead times."""
    days = F.datediff("delivery_date", "order_date")
    histogram = materialize(
        shop.orders("pickup_point_id", "order_date", "delivery_date")
        .groupBy("pickup_point_id", F.when(days >= 0, days).alias("days"))
        .agg(F.count("*").alias("orders"))
    )
    totals = histogram.groupBy("pickup_point_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum(F.col("days") * F.col("orders")).alias("total_days"),
        F.max("days").alias("max_days"),
    )
    return (
        shop.read("pickup_points")
        .join(totals, "pickup_point_id", "left")
        .join(
            compute_histogram_medians(histogram, ["pickup_point_id"], "days", "orders"),
            "pickup_point_id",
            "left",
        )
        .select(
            "pickup_point_id",
            "city",
            F.zeroifnull("order_count").alias("order_count"),
            F.zeroifnull("value_count").alias("timed_orders"),
            (F.col("total_days") / F.col("value_count")).alias("mean_days"),
            F.col("median").alias("median_days"),
            "max_days",
        )
    )
