"""Streaming queries over the user, product and order feeds.

Records may be redelivered or arrive weeks late, with no known bound. These streams therefore use no
watermark: they keep every ``feed_id`` in state and never drop late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.convert import MICROS_PER_DAY, floor_div, to_utc_date
from tablewright.functions.text import match_key, trim_text
from tablewright.operators.joins import compute_salt_counts, salt_count_expr
from tablewright.operators.lookups import Lookup, resolve
from tablewright.operators.validation import MALFORMED
from tablewright.operators.versions import get_last_per_key
from tablewright.plans import loads
from tablewright.plans.catch_up import extend_lookup
from tablewright.plans.migration import read_lookup_tables
from tablewright.plans.model import FEED_VERSION, ORDER_RULES
from tablewright.sources.sheets import Sheet
from tablewright.sources.warehouse import Table, Warehouse
from tablewright.streaming.batches import Batch, create_file_stream_reader, start_stream

LINE_LOG = Table(
    "order_line_log",
    {
        "feed_id": "bigint",
        "pair_no": "int",
        "order_id": "bigint",
        "exported_at": "timestamp",
        "article": "string",
        "quantity": "int",
    },
)
CURRENT_ORDERS = Table(
    "current_orders",
    {
        "order_id": "bigint",
        "feed_id": "bigint",
        "exported_at": "timestamp",
        "delivery_date": "date",
        "pickup_point_id": "bigint",
        "status_key": "string",
        "versions": "bigint",
        "first_exported_at": "timestamp",
    },
    key="order_id",
)
FEED_QUALITY = Table(
    "order_feed_quality",
    {
        "export_day": "date",
        "deliveries": "bigint",
        "records": "bigint",
        "missing_records": "bigint",
        "malformed_records": "bigint",
        "loadable_records": "bigint",
    },
)
CLIENT_MATCHES = Table(
    "new_client_matches",
    {
        "order_feed_id": "bigint",
        "user_feed_id": "bigint",
        "order_no": "string",
        "login": "string",
    },
)


def read_feed(spark: SparkSession, sheet: Sheet, folder: str) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the sheet's feed schema."""
    schema = Table(sheet.feed, sheet.feed_types).schema
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def resolved_keys_table(lookup: Lookup) -> Table:
    """Return the table where ``assign_lookup_keys`` stores the id assigned to each record."""
    columns = {"feed_id": "bigint", f"{lookup.stem}_key": "string", lookup.id: "bigint"}
    return Table(f"{lookup.stem}_assignments", columns)


def log_order_lines(
    orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each order record's lines, validated against the products table at processing time."""

    def process_batch(batch: Batch) -> None:
        articles = loads.get_known_articles(warehouse.read("products"))
        batch.append(LINE_LOG, loads.order_lines(batch.rows, articles, "feed_id"))

    warehouse.create_if_absent(LINE_LOG)
    deduplicated_df = (
        loads.with_order_id(orders)
        .select("order_id", "items", *FEED_VERSION)
        .dropDuplicates(["feed_id"])
    )
    return start_stream(deduplicated_df, warehouse, LINE_LOG.name, process_batch, every)


def track_current_orders(
    orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest valid record, with its version count and earliest export time."""

    def process_batch(batch: Batch) -> None:
        if batch.is_applied_to(CURRENT_ORDERS):
            return
        affected_files = warehouse.files_holding(CURRENT_ORDERS, batch.rows)
        merged_df = get_last_per_key(
            warehouse.read(CURRENT_ORDERS.name, affected_files).unionByName(batch.rows),
            "order_id",
            FEED_VERSION,
            F.sum("versions").alias("all_versions"),
            F.min("first_exported_at").alias("earliest"),
        ).withColumns(
            {"versions": F.col("all_versions"), "first_exported_at": F.col("earliest")}
        )
        warehouse.replace_files(
            CURRENT_ORDERS, affected_files, merged_df, **batch.label
        )

    warehouse.create_if_absent(CURRENT_ORDERS)
    valid_df = ORDER_RULES.accepted(orders).withColumns(
        {
            "status_key": match_key("status"),
            "versions": F.lit(1),
            "first_exported_at": F.col("exported_at"),
        }
    )
    deduplicated_df = CURRENT_ORDERS.conform(valid_df).dropDuplicates(["feed_id"])
    return start_stream(
        deduplicated_df, warehouse, CURRENT_ORDERS.name, process_batch, every
    )


def assign_lookup_keys(
    lookup: Lookup, records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Resolve each record's name to its id in a stored lookup table, inserting any new names."""
    table = resolved_keys_table(lookup)

    def process_batch(batch: Batch) -> None:
        extend_lookup(warehouse, lookup, batch.rows)
        resolved_df = resolve(
            batch.rows, read_lookup_tables(warehouse, lookup), spread_by=["feed_id"]
        )
        batch.append(
            table,
            resolved_df.withColumn(f"{lookup.stem}_key", lookup.key_of(lookup.name)),
        )

    warehouse.create_if_absent(table)
    deduplicated_df = (
        records.select("feed_id", lookup.column).dropna().dropDuplicates(["feed_id"])
    )
    return start_stream(deduplicated_df, warehouse, table.name, process_batch, every)


def monitor_order_feed(
    orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count deliveries and distinct loadable or rejected records per UTC export date."""
    reason = F.col("reason")
    is_record = F.col("is_record")
    validated_df = ORDER_RULES.judged(orders).select(
        "feed_id", to_utc_date("exported_at").alias("export_day"), "reason"
    )
    # Every row counts as a delivery; the deduplicated rows are counted again as records.
    counts_df = (
        validated_df.withColumn("is_record", F.lit(False))
        .unionByName(
            validated_df.dropDuplicates(["feed_id"]).withColumn(
                "is_record", F.lit(True)
            )
        )
        .groupBy("export_day")
        .agg(
            F.count_if(~is_record).alias("deliveries"),
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & (reason != MALFORMED)).alias("missing_records"),
            F.count_if(is_record & (reason == MALFORMED)).alias("malformed_records"),
            F.count_if(is_record & reason.isNull()).alias("loadable_records"),
        )
    )

    def process_batch(batch: Batch) -> None:
        warehouse.replace(FEED_QUALITY, batch.rows)

    warehouse.create_if_absent(FEED_QUALITY)
    return start_stream(
        counts_df,
        warehouse,
        FEED_QUALITY.name,
        process_batch,
        every,
        output_mode="complete",
    )


def match_new_clients(
    orders: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    orders_like: DataFrame | None = None,
) -> StreamingQuery:
    """Join order records to client accounts by name where the export times are at most a day apart.

    The join key includes a salt and a two-day time bucket, so a record is only compared with state
    from its own bucket. Hot names in ``orders_like``, a static table of representative orders, get salt
    counts based on their share of rows and the number of tasks, and only their accounts are replicated.
    Salt counts are computed on first start and stored with the table, since the state keys depend on them.
    """
    if not warehouse.exists(CLIENT_MATCHES.name):
        client_keys_df = (
            orders_like
            and orders_like.select(
                match_key("client_name").alias("client_key")
            ).dropna()
        )
        warehouse.commit(
            CLIENT_MATCHES,
            {},
            {
                "salts": (
                    compute_salt_counts(client_keys_df, "client_key")
                    if client_keys_df
                    else {}
                )
            },
        )
    salt_count = salt_count_expr(
        "client_key", warehouse.labels(CLIENT_MATCHES.name)["salts"]
    )
    period_micros = 2 * MICROS_PER_DAY
    exported_micros = F.unix_micros("exported_at")
    keyed_orders_df = orders.filter(F.isnotnull("client_name")).select(
        F.col("feed_id").alias("order_feed_id"),
        trim_text("order_no").alias("order_no"),
        exported_micros.alias("ordered_at"),
        match_key("client_name").alias("client_key"),
        floor_div(exported_micros, period_micros).alias("period"),
    )
    keyed_orders_df = keyed_orders_df.withColumn(
        "salt", F.pmod(F.xxhash64("order_feed_id"), salt_count).cast("int")
    )
    first_period = floor_div(F.col("joined_at") - MICROS_PER_DAY, period_micros)
    accounts_df = (
        loads.get_clients(
            loads.clean_user_records(users.filter(F.isnotnull("full_name")))
        )
        .select(
            F.col("feed_id").alias("user_feed_id"),
            "login",
            "client_key",
            exported_micros.alias("joined_at"),
        )
        .dropDuplicates(["user_feed_id"])
        .withColumn("period", F.explode(F.array(first_period, first_period + 1)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
    )
    matches_df = (
        keyed_orders_df.dropDuplicates(["order_feed_id"])
        .join(accounts_df, ["client_key", "period", "salt"])
        .filter(F.abs(F.col("ordered_at") - F.col("joined_at")) <= MICROS_PER_DAY)
    )

    def process_batch(batch: Batch) -> None:
        batch.append(CLIENT_MATCHES, batch.rows)

    return start_stream(
        CLIENT_MATCHES.conform(matches_df),
        warehouse,
        CLIENT_MATCHES.name,
        process_batch,
        every,
    )
