"""Sales and delivery reports, with orders deduplicated by order number and products by article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.workspace import Workspace
from tablewright.plans.model import TABLES
from tablewright.reports import delivery, sales


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate, then join the normalized tables into a fact table with one priced row per order line."""
    job = Workspace(spark, data_dir)
    return job.warehouse.save(
        "order_line_facts", sales.build_line_facts(job.load(*TABLES, unique_keys=True))
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order with its client, pickup address and total before and after discount."""
    return sales.order_totals(Workspace(spark, data_dir).dry_run)


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by category and month, with subtotals and a grand total."""
    return sales.category_month_rollup(Workspace(spark, data_dir).dry_run)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most ordered products in each category."""
    return sales.find_top_products(Workspace(spark, data_dir).dry_run)


def stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with insufficient stock to cover unshipped orders."""
    return sales.stock_shortfall(Workspace(spark, data_dir).dry_run)


def articles_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that appear together in at least three orders."""
    return sales.find_bought_together(Workspace(spark, data_dir).dry_run)


def pickup_point_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup point's order count and order-to-delivery lead times in days."""
    return delivery.compute_lead_times(Workspace(spark, data_dir).dry_run)
