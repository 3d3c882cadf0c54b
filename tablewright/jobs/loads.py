"""Single-table load jobs: each loads a table's dependencies, writes the table and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import match_key
from tablewright.jobs.workspace import (
    ORDER_TABLES,
    PRODUCT_TABLES,
    USER_TABLES,
    Workspace,
)
from tablewright.operators.frames import union_all
from tablewright.operators.joins import lookup_join, join_lookups
from tablewright.operators.lookups import Lookup, assign_surrogate_keys
from tablewright.plans import model
from tablewright.plans.extracts import write_sample_subset
from tablewright.plans.flat_tables import normalize_table


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Workspace(spark, data_dir).load(name).read(name)


def load_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the three fixed roles and count the staged users per role."""
    job = Workspace(spark, data_dir)
    user_counts = (
        job.dry_run.read("users")
        .groupBy("role_id")
        .agg(F.count("*").alias("user_count"))
    )
    return (
        job.load("roles")
        .read("roles")
        .join(user_counts, "role_id", "left")
        .fillna(0, ["user_count"])
    )


def load_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order status lookup table with surrogate keys."""
    return _load_table(spark, data_dir, "order_statuses")


def load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category lookup, with generated keys."""
    return _load_table(spark, data_dir, "categories")


def load_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manufacturer lookup table with surrogate keys."""
    return _load_table(spark, data_dir, "manufacturers")


def load_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supplier lookup table with surrogate keys."""
    return _load_table(spark, data_dir, "suppliers")


def load_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pickup points, trimmed and keyed by their position in the export."""
    return _load_table(spark, data_dir, "pickup_points")


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users that have one of the three known roles, assigning surrogate keys."""
    return Workspace(spark, data_dir).load(*USER_TABLES).read("users").drop("feed_id")


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the products with typed numeric columns and lookup keys, then join the lookup names."""
    job = Workspace(spark, data_dir)
    shop = job.load(*PRODUCT_TABLES, "rejected_products")
    enriched_df = shop.with_names(
        shop.read("products"), model.PRODUCT_LOOKUPS, "src_row"
    )
    return enriched_df.select(
        *model.PRODUCTS.columns, *(lookup.name for lookup in model.PRODUCT_LOOKUPS)
    )


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders with their source order numbers, one row per client matched by name."""
    shop = Workspace(spark, data_dir).load(*ORDER_TABLES, "rejected_orders")
    enriched_df = shop.with_names(shop.read("sales_orders"), [model.STATUS], "src_row")
    return enriched_df.select(*model.SALES_ORDERS.columns, "status_name")


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the item lists into order lines for known products and overwrite the table."""
    job = Workspace(spark, data_dir)
    job.warehouse.replace(model.ORDER_LINES, job.dry_run.read("order_lines"))
    return job.warehouse.read("order_lines").drop("feed_id")


def dedupe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products by article, keeping the last record for each."""
    shop = Workspace(spark, data_dir).load(*PRODUCT_TABLES, unique_keys=True)
    name_columns = [lookup.name for lookup in model.PRODUCT_LOOKUPS]
    return shop.catalogue(
        "src_row",
        "title",
        "price",
        "current_discount",
        "quantity_in_stock",
        *name_columns,
        "copies",
    )


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders by order number, resolving repeated numbers and ambiguous client matches."""
    shop = Workspace(spark, data_dir).load(*ORDER_TABLES, unique_keys=True)
    columns = [
        "src_row",
        "order_date",
        "delivery_date",
        "pickup_point_id",
        "user_id",
        "receive_code",
        "status_name",
    ]
    return shop.orders(*columns, "copies", "client_matches")


def assign_client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the orders' client names with dense surrogate keys in order of first appearance."""
    job = Workspace(spark, data_dir)
    orders = job.staging.rows(model.ORDER_SHEET)
    key_map = job.warehouse.save(
        "client_keys",
        assign_surrogate_keys(orders, "client_name", "src_row", "client_key"),
    )
    name_keys = orders.select("src_row", match_key("client_name").alias("name_key"))
    return lookup_join(
        name_keys, key_map, "name_key", "left", spread_by=["src_row"]
    ).select("src_row", "client_key")


def normalize_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract brand and type lookup tables from ``part`` using generic flat-table normalization."""
    warehouse = Workspace(spark, data_dir).warehouse
    lookups = [Lookup("brands", "p_brand", "brand"), Lookup("types", "p_type", "type")]
    parts = normalize_table(
        spark.read.parquet(f"{data_dir}/part.parquet"),
        "parts",
        "p_partkey",
        lookups,
        warehouse,
    )
    lookup_tables = {lookup.id: warehouse.read(lookup.table) for lookup in lookups}
    enriched_df = join_lookups(parts, lookup_tables, spread_by=["p_partkey"])
    return enriched_df.select(
        "p_partkey", "brand_id", "brand_name", "type_id", "type_name"
    )


def trial_migration_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a deterministic 5% sample of the orders, plus every record they reference."""
    job = Workspace(spark, data_dir)
    subset = write_sample_subset(job.staging, job.warehouse)
    return union_all(
        subset.rows(sheet).select(F.lit(sheet.table).alias("table_name"), "src_row")
        for sheet in model.SHEETS
    )
