from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tablewright.llm.__main__ import main
from tablewright.llm.sharding import with_shards, write_shards
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import collect_counter, create_df


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        f"{n} " + ("x" * rng.choice([1, 12]) + " ") * int(rng.lognormvariate(3, 1))
        for n in range(4_000)
    ]
    return list(
        enumerate(texts + ["a third of all rows"] * 2_100 + ["a small group"] * 60)
    )


@pytest.mark.parametrize("lane_size", [64, 1_000])
def test_balances_bytes_tokens_and_rows_across_shards(as_if_large, lane_size):
    docs_df = create_df(as_if_large, make_skewed_rows(), DOCUMENT_SCHEMA)
    sharded_pdf = with_shards(
        docs_df, 8, groups_per_lane_and_shard=lane_size
    ).toPandas()
    assert sorted(sharded_pdf.doc_id) == list(range(6_160))
    metrics_pdf = sharded_pdf.assign(
        bytes=sharded_pdf.text.str.len() + 16,
        tokens=sharded_pdf.text.str.split().str.len(),
        rows=1,
    )
    totals = metrics_pdf.groupby("shard")[["bytes", "tokens", "rows"]].sum()
    assert list(totals.index) == list(range(8))
    assert ((totals / totals.mean() - 1).abs().max() < [0.02, 0.08, 0.08]).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    small_group = sharded_pdf[sharded_pdf.text == "a small group"]
    assert (
        small_group.shard.nunique(),
        small_group.slot.max() - small_group.slot.min(),
    ) == (1, 59)


def test_edge_case_rows_are_assigned_slots_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
        (4, "long " * 400_000),
    ]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["_key", "group", "shard"], F.lit("mine"))
    )
    sharded_df = with_shards(docs_df, 3)
    assert collect_counter(
        sharded_df, "doc_id", "text", "_key", "group"
    ) == collect_counter(docs_df, "doc_id", "text", "_key", "group")
    assert collect_counter(with_shards(docs_df.repartition(5), 3)) == collect_counter(
        sharded_df
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_shards = [
        spark.read.parquet(str(shard_dir)).collect()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(map(len, written_shards)) == len(rows)
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in written_shards
    )


def test_cli_assigns_documents_to_forty_balanced_shards(spark, sample_data, tmp_path):
    input_dir = str(sample_data / "sf0.01")
    output_dir = str(tmp_path / "listing")
    main(["shard_documents", input_dir, output_dir])
    sharded_pdf = (
        spark.read.parquet(output_dir)
        .join(spark.read.parquet(f"{input_dir}/documents.parquet"), "doc_id")
        .toPandas()
    )
    encoded = [text.encode() for text in sharded_pdf.text]
    assert list(zip(sharded_pdf["size"], sharded_pdf.text_crc32)) == [
        (len(text) + 16, zlib.crc32(text)) for text in encoded
    ]
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(40))
    assert shard_sizes.max() < 1.02 * shard_sizes.mean()


def test_empty_input_returns_no_rows(spark):
    assert with_shards(create_df(spark, [], DOCUMENT_SCHEMA), 40).collect() == []
