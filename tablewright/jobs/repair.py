"""Jobs that propose repairs to the exports for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import match_key
from tablewright.jobs.workspace import Workspace
from tablewright.plans import loads
from tablewright.plans.migration import Migration, summarize_tables
from tablewright.plans.model import (
    CATEGORY,
    ORDER_SHEET,
    PICKUP_POINTS,
    PRODUCT_LOOKUPS,
    PRODUCT_SHEET,
    USER_SHEET,
)
from tablewright.quality.names import count_spellings
from tablewright.repair import corrections, duplicates, values
from tablewright.repair.imputation import (
    DeliveryTimeModel,
    WordVoteClassifier,
    with_delivery_features,
)
from tablewright.runtime import run_concurrently, materialize


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user accounts linked by shared names or logins."""
    return duplicates.cluster_users(
        loads.assign_user_ids(Workspace(spark, data_dir).staging.rows(USER_SHEET))
    )


def lookup_typo_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled and truncated category, manufacturer and supplier names under a canonical name."""
    return duplicates.cluster_typos(
        count_spellings(Workspace(spark, data_dir).staging, PRODUCT_LOOKUPS)
    )


def suggest_client_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended client for orders whose client name is unmatched because of a single typo."""
    staging = Workspace(spark, data_dir).staging
    return duplicates.suggest_clients(
        staging.rows(ORDER_SHEET), loads.assign_user_ids(staging.rows(USER_SHEET))
    )


def merge_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pickup points by address, remap their orders, and summarize the impact."""
    job = Workspace(spark, data_dir)
    warehouse = job.warehouse
    points = materialize(
        duplicates.with_canonical_point(job.dry_run.read("pickup_points"))
    )
    canonical_points = points.filter(F.col("pickup_point_id") == F.col("kept_point_id"))
    order_points = duplicates.remap_order_points(
        job.dry_run.orders("pickup_point_id"), points
    )
    run_concurrently(
        spark,
        [
            lambda: warehouse.replace(PICKUP_POINTS, canonical_points),
            lambda: warehouse.save("order_points", order_points),
        ],
    )
    return duplicates.summarize_merge_impact(points, warehouse.read("order_points"))


def realign_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover order lines lost when a missing or extra token misaligns a packed list."""
    job = Workspace(spark, data_dir)
    return values.recover_shifted_lines(
        job.staging.rows(ORDER_SHEET),
        loads.get_known_articles(job.dry_run.read("products")),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices far from their category's median, such as those missing a decimal point."""
    shop = Workspace(spark, data_dir).dry_run
    return values.find_price_outliers(
        shop.with_names(shop.read("products"), [CATEGORY], "src_row")
    )


def propose_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose cell-level corrections for decimal commas and for typos in lookup and client names."""
    return corrections.propose_corrections(Workspace(spark, data_dir).staging)


def migrate_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate with every proposed correction applied, and count each table's rows and keys."""
    job = Workspace(spark, data_dir)
    proposed = job.warehouse.save(
        "corrections", corrections.propose_corrections(job.staging)
    )
    Migration(corrections.with_corrections(job.staging, proposed), job.warehouse).run()
    return summarize_tables(job.warehouse)


def _is_training_row(id_col: str, label_col: str) -> Column:
    """Match labeled rows, holding out every fifth id so the output can be used to evaluate the model."""
    return F.isnotnull(label_col) & (F.col(id_col) % 5 != 0)


def predict_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on product text and predict categories for unlabeled and held-out products."""
    products = (
        Workspace(spark, data_dir)
        .staging.rows(PRODUCT_SHEET)
        .select(
            "src_row",
            F.nullif(match_key("category"), F.lit("")).alias("actual_category"),
            F.concat_ws(" ", "title", "description").alias("text"),
        )
    )
    is_training = _is_training_row("src_row", "actual_category")
    model = WordVoteClassifier.fit(
        products.filter(is_training), "text", "actual_category"
    )
    return model.predict(
        products.filter(~is_training), "src_row", "text", "predicted_category"
    ).drop("text")


def estimate_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a delivery time model and predict delivery days for undelivered and held-out orders."""
    shop = Workspace(spark, data_dir).dry_run
    orders = (
        shop.orders("order_date", "delivery_date", "pickup_point_id")
        .withColumn("actual_days", F.datediff("delivery_date", "order_date"))
        .filter(F.isnotnull("order_date") & (F.zeroifnull("actual_days") >= 0))
    )
    features = with_delivery_features(orders, shop.read("pickup_points"))
    features = materialize(
        features.select("order_id", "actual_days", "city", "weekday")
    )
    is_training = _is_training_row("order_id", "actual_days")
    model = DeliveryTimeModel.fit(features.filter(is_training), "actual_days")
    return model.predict(features.filter(~is_training), "predicted_days").drop(
        "city", "weekday"
    )
