"""Row-level reconciliation of the stored tables against the expected output of the staged export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import compact_key
from tablewright.operators.frames import union_all
from tablewright.operators.joins import join_lookups
from tablewright.operators.key_filter import KeyBloomFilter
from tablewright.plans.migration import Migration
from tablewright.plans.model import (
    LOOKUP_SHEETS,
    PARENTS,
    PUBLIC_COLUMNS,
    TABLE_KEYS,
    TABLES,
)
from tablewright.plans.shop import has_unique_keys
from tablewright.runtime import scratch_dir, scratch_scope
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse

# Name column of each lookup table. These tables are compared by name rather than by surrogate key.
_MEMBER_NAMES = {"roles": "role_name"} | {
    lookup.table: lookup.name for lookup in LOOKUP_SHEETS
}
_BLOCK = "_block"
# Numeric keys that differ only in this many low-order bits share a block.
_BLOCK_BITS = 4


def write_differences(
    staging: Staging, stored: Warehouse, output_dir: str
) -> DataFrame:
    """Write the ``missing``, ``unexpected`` and ``changed`` keys to a new Parquet directory and return them.

    The expected tables are built by rerunning the migration, with unique keys if the stored tables have
    them. The stored tables are not modified. Rows that share a key, such as the lines of an order, are
    compared as a multiset. The result lists the differing columns without their values, so it never
    exposes passwords.

    Blocks of adjacent keys are first compared by checksum, and only rows in mismatched blocks are shuffled.
    """
    spark = stored.spark
    with scratch_scope():
        expected = Warehouse(spark, scratch_dir(spark, "expected"), in_key_order=False)
        Migration(staging, expected, has_unique_keys(stored, "sales_orders")).load(
            TABLES
        )
        table_pairs = {
            name: (
                _normalize_for_comparison(expected, name),
                _normalize_for_comparison(stored, name),
            )
            for name in TABLES
        }
        mismatch_filter = KeyBloomFilter(
            _find_mismatched_blocks(table_pairs.values()), _BLOCK
        )
        differences = union_all(
            _diff_table(
                name,
                *(
                    mismatch_filter.candidates(df).drop(_BLOCK)
                    for df in table_pairs[name]
                ),
            )
            for name in TABLES
        )
        differences.write.parquet(output_dir)
    return spark.read.schema(differences.schema).parquet(output_dir)


def _normalize_for_comparison(warehouse: Warehouse, table: str) -> DataFrame:
    """Return a table's ``key_value``, block ID and columns in a compact, canonical form for comparison."""
    lookup_tables = {
        TABLE_KEYS[parent]: parent
        for parent in PARENTS.get(table, ())
        if parent in _MEMBER_NAMES
    }
    lookup_dfs = {
        key: warehouse.read(lookup).select(
            key, F.lower(_MEMBER_NAMES[lookup]).alias(lookup)
        )
        for key, lookup in lookup_tables.items()
    }
    df = join_lookups(
        warehouse.read(table),
        lookup_dfs,
        "left",
        spread_by=[TABLE_KEYS[table], "src_row"],
    )
    natural_keys = {key: F.col(lookup) for key, lookup in lookup_tables.items()} | {
        "article": F.lower("article")
    }
    if table in _MEMBER_NAMES:
        natural_keys[TABLE_KEYS[table]] = F.lower(_MEMBER_NAMES[table])
    df = df.select(
        [
            natural_keys.get(column, F.col(column)).alias(column)
            for column in PUBLIC_COLUMNS[table]
        ]
    )
    compact_columns = (
        compact_key(F.col(column)).alias(column) if dtype == "string" else column
        for column, dtype in df.dtypes
    )
    key = F.col(TABLE_KEYS[table])
    block = (
        key
        if dict(df.dtypes)[TABLE_KEYS[table]] == "string"
        else F.shiftright(key, _BLOCK_BITS)
    )
    return df.select(
        key.cast("string").alias("key_value"),
        F.xxhash64(F.lit(table), block).alias(_BLOCK),
        *compact_columns,
    )


def _find_mismatched_blocks(
    table_pairs: Iterable[tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Find blocks whose rows differ as multisets, using checksums over 128 bits of each row's SHA-256."""
    digests = union_all(
        df.select(
            _BLOCK,
            F.sha2(F.to_json(F.struct(*df.drop(_BLOCK).columns)), 256),
            F.lit(sign),
        ).toDF(_BLOCK, "digest", "sign")
        for pair in table_pairs
        for df, sign in zip(pair, (1, -1))
    )
    digest_words = {
        f"word_{start}": F.conv(F.substring("digest", start, 8), 16, 10)
        for start in range(1, 32, 8)
    }
    signed_sums = (
        F.sum(word.cast("bigint") * F.col("sign")).alias(name)
        for name, word in digest_words.items()
    )
    return (
        digests.groupBy(_BLOCK)
        .agg(*signed_sums)
        .filter(F.greatest(*map(F.abs, digest_words)) > 0)
    )


def _diff_table(table: str, expected: DataFrame, stored: DataFrame) -> DataFrame:
    def get_name_if_varying(column: str) -> Column:
        return F.when(F.min(F.struct(column)) != F.max(F.struct(column)), column)

    combined = expected.withColumn("is_stored", F.lit(False)).union(
        stored.withColumn("is_stored", F.lit(True))
    )
    row_counts = combined.groupBy(*expected.columns).agg(
        F.count_if(~F.col("is_stored")).alias("expected"),
        F.count_if("is_stored").alias("stored"),
    )
    compared_columns = [] if table == "order_lines" else PUBLIC_COLUMNS[table]
    difference = F.when(F.sum("stored") == 0, "missing").when(
        F.sum("expected") == 0, "unexpected"
    )
    key_summary = row_counts.groupBy("key_value").agg(
        difference.when(
            F.bool_or(F.col("expected") != F.col("stored")), "changed"
        ).alias("difference"),
        F.nullif(
            F.concat_ws(",", *map(get_name_if_varying, compared_columns)), F.lit("")
        ).alias("varying"),
    )
    changed_columns = F.when(F.col("difference") == "changed", F.col("varying")).alias(
        "changed_columns"
    )
    mismatched_keys = key_summary.dropna(subset="difference")
    return mismatched_keys.select(
        F.lit(table).alias("table_name"), "key_value", "difference", changed_columns
    )
