"""Exact deduplication, aggregated in three stages so that no task receives all copies of a text.

Each task first aggregates the duplicates in its own partition. These partial results are merged across
partitions that share a salt, and a final stage compares the best row from each salt. Every stage groups
by the full content as well as its digest, so hash collisions cannot cause false matches.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.columns import (
    WHITE_SPACE,
    extract_row_id,
    null_to_empty,
    make_row_key,
)
from tablewright.llm.execution import repartition_if_small
from tablewright.llm.selection import filter_retained_rows

# A salted group contains duplicates from at most this many input partitions, regardless of table size.
_PARTITIONS_PER_SALT = 4


def without_white_space(text: Column) -> Column:
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character)), WHITE_SPACE, text
    )


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group exact duplicates and return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are duplicates if they are identical after ``normalize``. Each group keeps the row whose
    original text has the most characters, breaking ties by smallest id (nulls last). Null and empty
    texts form one group. Fully identical rows are all counted, but at most one is kept. Texts are
    compared in full regardless of length, other columns are ignored, and empty input returns no rows.
    """
    decisions = _compute_dedup_decisions(
        docs, id_column, text_column, normalize, digest
    )
    ids = extract_row_id(F.col("key")).alias(id_column), extract_row_id(
        F.col("keep_key")
    ).alias("keep_id")
    return decisions.select(*ids, "group_size", "kept", "digest")


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    decisions = _compute_dedup_decisions(
        docs, id_column, text_column, normalize, sha256
    ).select("key", "kept")
    return filter_retained_rows(docs, make_row_key(id_column, text_column), decisions)


def _compute_dedup_decisions(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    normalize: Callable,
    digest: Callable,
) -> DataFrame:
    texts = repartition_if_small(docs.select(id_column, text_column).toDF("id", "text"))
    normalized = texts.select(
        normalize(null_to_empty("text")).alias("content"),
        F.struct(
            (-F.length(null_to_empty("text"))).alias("brevity"),
            make_row_key("id", "text").alias("key"),
        ).alias("rank"),
        F.floor(F.spark_partition_id() / _PARTITIONS_PER_SALT).alias("salt"),
    ).withColumn("digest", digest(F.col("content")))

    # Spark's partial aggregation is the map-side stage; the final aggregation merges each salt's partitions.
    salted = normalized.groupBy("digest", "salt", "content").agg(
        F.sort_array(F.collect_list("rank")).alias("members")
    )
    salted = salted.withColumn(
        "group", F.struct(F.col("members")[0].alias("winner"), "salt", "digest")
    )

    content_window = Window.partitionBy("digest", "content")
    group_stats = salted.select(
        "digest", "content", "group", F.size("members").alias("size")
    ).select(
        "group",
        F.min("group").over(content_window).alias("best"),
        F.sum("size").over(content_window).alias("group_size"),
    )
    members = salted.select("group", "members").join(group_stats, "group")
    return members.select("*", F.posexplode("members").alias("place", "member")).select(
        F.col("member.key").alias("key"),
        F.col("best.winner.key").alias("keep_key"),
        "group_size",
        ((F.col("group") == F.col("best")) & (F.col("place") == 0)).alias("kept"),
        F.col("group.digest").alias("digest"),
    )
