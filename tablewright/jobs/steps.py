"""Jobs that run individual migration steps, for debugging how a record is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.convert import to_bigint
from tablewright.functions.text import match_key
from tablewright.jobs.workspace import Workspace
from tablewright.operators.frames import count_rows, union_all
from tablewright.operators.joins import lookup_join
from tablewright.operators.lookups import Lookup, resolve
from tablewright.operators.ordering import number_rows
from tablewright.operators.packed import explode_tokens, split_tokens, unpack_pairs
from tablewright.plans import loads, model
from tablewright.plans.migration import import_files, read_lookup_tables
from tablewright.plans.model import (
    LOOKUP_SHEETS,
    ORDER_SHEET,
    PRODUCT_SHEET,
    SHEETS,
    USER_SHEET,
)
from tablewright.quality.names import count_spellings
from tablewright.sources.csv_import import problems_table
from tablewright.sources.line_archive import describe_header_columns
from tablewright.sources.sheets import Sheet
from tablewright.sources.warehouse import Table


def _read_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Workspace(spark, data_dir).staging.rows(ORDER_SHEET).select("src_row", "items")
    )


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the files of all four sheets, and count each sheet's staged rows and problems."""
    job = Workspace(spark, data_dir)
    import_files(job.restored_files(), job.warehouse)
    return job.warehouse.row_counts(
        [name for sheet in SHEETS for name in (sheet.table, problems_table(sheet).name)]
    )


def header_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header spellings in each sheet's files, with their column names and file counts."""
    headers = describe_header_columns(Workspace(spark, data_dir).archive(), SHEETS)
    by_spelling = headers.groupBy(
        F.substring_index("file_name", "_", 1).alias("sheet"), "raw_name", "column_name"
    )
    return by_spelling.agg(F.count_distinct("file_name").alias("file_count"))


def staging_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staging table's columns, and return its row count and source row range."""
    staging = Workspace(spark, data_dir).staging
    tables = {sheet.table: staging.rows(sheet) for sheet in SHEETS}
    return count_rows(
        tables, F.min("src_row").alias("first_row"), F.max("src_row").alias("last_row")
    )


def role_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct staged role name to its predefined role id, if any."""
    users = Workspace(spark, data_dir).staging.rows(USER_SHEET)
    role_counts = users.groupBy("role_name").agg(F.count("*").alias("row_count"))
    return role_counts.withColumn("role_id", loads.role_id("role_name"))


def cleaned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaned user records to be loaded, without user ids or passwords."""
    return (
        Workspace(spark, data_dir)
        .dry_run.read("users")
        .select("src_row", "role_id", "full_name", "login")
    )


def lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the members of the four extracted lookups, before ids are assigned."""
    staging = Workspace(spark, data_dir).staging
    return union_all(
        lookup.names(staging.rows(sheet))
        .select(F.lit(lookup.table), lookup.name)
        .toDF("lookup_name", "member_name")
        for lookup, sheet in LOOKUP_SHEETS.items()
    )


def collation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lookup's members under case-sensitive and case-insensitive comparison."""
    return (
        count_spellings(Workspace(spark, data_dir).staging, LOOKUP_SHEETS)
        .groupBy("lookup_name")
        .agg(
            F.count("*").alias("with_case"),
            F.count_distinct(match_key("spelling")).alias("without_case"),
        )
    )


def classified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product records that have the required category, manufacturer and supplier."""
    products = Workspace(spark, data_dir).staging.rows(PRODUCT_SHEET)
    return products.select("src_row", *model.PRODUCT_RULES.required).dropna()


def _resolve_lookup_keys(job: Workspace, sheet: Sheet, *lookups: Lookup) -> DataFrame:
    job.load(*(lookup.table for lookup in lookups))
    resolved = resolve(
        job.staging.rows(sheet),
        read_lookup_tables(job.warehouse, *lookups),
        spread_by=["src_row"],
    )
    return resolved.select("src_row", *(lookup.id for lookup in lookups))


def product_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the three lookup ids for each product record that has all three names."""
    return _resolve_lookup_keys(
        Workspace(spark, data_dir), PRODUCT_SHEET, *model.PRODUCT_LOOKUPS
    )


def order_status_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the status id for each order record that has a status."""
    return _resolve_lookup_keys(Workspace(spark, data_dir), ORDER_SHEET, model.STATUS)


def order_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clients matching each order record by name, or null if none do. Staff are excluded."""
    staging = Workspace(spark, data_dir).staging
    orders = staging.rows(ORDER_SHEET)
    users = loads.assign_user_ids(staging.rows(USER_SHEET))
    return loads.join_all_matching_clients(orders, users, orders).select(
        "src_row", "user_id"
    )


def order_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gapless surrogate key each order record would get if its order number were not used."""
    return number_rows(
        _read_item_lists(spark, data_dir).select("src_row"), ["src_row"], "position"
    )


def order_number_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the mapping from raw order number to order id, which is null if the number is invalid."""
    job = Workspace(spark, data_dir)
    keys = job.staging.rows(ORDER_SHEET).select(
        "src_row", "order_no", to_bigint("order_no").alias("order_id")
    )
    return job.warehouse.save("order_number_keys", keys)


def order_record_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid order records from the main export, then from the feed, to a log table."""
    job = Workspace(spark, data_dir)
    lineage_cols = ("src_row", "feed_id")
    log_table = Table(
        "order_record_log",
        dict.fromkeys(("order_id", *lineage_cols), "bigint") | {"order_date": "date"},
        lineage_cols,
    )
    for records in (
        job.staging.rows(ORDER_SHEET),
        job.staging.feed(ORDER_SHEET).distinct(),
    ):
        job.warehouse.append(log_table, model.ORDER_RULES.accepted(records))
    return job.warehouse.read(log_table.name)


def explode_item_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the item lists into one row per token, with its position and the next token."""
    return explode_tokens(_read_item_lists(spark, data_dir), "items")


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's occurrences in the item lists; rare tokens can reveal unexpected text."""
    return (
        explode_item_tokens(spark, data_dir)
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )


def empty_token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate empty tokens in the item lists, caused by extra commas or missing quantities."""
    return (
        explode_item_tokens(spark, data_dir)
        .filter(F.col("token") == "")
        .select("src_row", "token_no")
    )


def listed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each article key, taken from the odd-numbered tokens of the item lists."""
    article_keys = loads.extract_article_keys(_read_item_lists(spark, data_dir))
    return article_keys.groupBy("article_key").agg(F.count("*").alias("occurrences"))


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each article token with the quantity token that follows it, before validation."""
    return unpack_pairs(
        _read_item_lists(spark, data_dir), "items", "article", "quantity_text"
    ).dropna()


def _get_valid_item_entries(orders: DataFrame) -> DataFrame:
    return loads.explode_order_items(loads.with_order_id(orders)).filter(
        F.isnotnull("quantity")
    )


def well_formed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs with a valid order number and quantity, including those with unknown articles."""
    pairs = _get_valid_item_entries(
        Workspace(spark, data_dir).staging.rows(ORDER_SHEET)
    )
    return pairs.select("src_row", "pair_no", "order_id", "article", "quantity")


def ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each loaded product that appears in at least one item list."""
    job = Workspace(spark, data_dir)
    article_keys = loads.extract_article_keys(job.staging.rows(ORDER_SHEET)).distinct()
    products = loads.get_keyed_products(job.staging.rows(PRODUCT_SHEET))
    return lookup_join(
        products, article_keys, "article_key", "left_semi", spread_by=["src_row"]
    ).select("src_row", "article")


def unpacking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows after each stage of unpacking item lists into order lines."""
    job = Workspace(spark, data_dir)
    orders = job.staging.rows(ORDER_SHEET)
    list_counts = orders.agg(
        F.count("items").alias("lists"),
        F.sum(F.array_size(split_tokens("items"))).alias("tokens"),
    )
    known_articles = loads.get_known_articles(job.dry_run.read("products")).withColumn(
        "known", F.lit(True)
    )
    article_counts = (
        _get_valid_item_entries(orders)
        .groupBy("article_key")
        .count()
        .join(known_articles, "article_key", "left")
    )
    pair_counts = article_counts.agg(
        F.sum("count").alias("well_formed_pairs"),
        F.sum(F.when(F.col("known"), F.col("count"))).alias("order_lines"),
    )
    return union_all(
        counts.unpivot([], counts.columns, "stage", "row_count")
        for counts in (list_counts, pair_counts)
    ).fillna(0)


def reload_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the order lines after later exports add previously missing articles."""
    job = Workspace(spark, data_dir)
    job.warehouse.replace(model.ORDER_LINES, job.dry_run.read("order_lines"))
    records = union_all(
        [job.staging.rows(PRODUCT_SHEET), job.staging.feed(PRODUCT_SHEET)]
    )
    products = model.PRODUCT_RULES.accepted(records)
    orders = loads.with_order_id(job.staging.rows(ORDER_SHEET))
    job.warehouse.replace(
        model.ORDER_LINES, loads.order_lines(orders, loads.get_known_articles(products))
    )
    return job.warehouse.read("order_lines").drop("feed_id")
