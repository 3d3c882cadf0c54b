"""Large tables are shuffled only when necessary, and partition sizes stay bounded. All test data is synthetic."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright import runtime
from tablewright.operators import key_filter, near_match
from tablewright.plans import catalog, catch_up, loads
from tablewright.plans.model import ORDER_SHEET
from tablewright.plans.shop import StoredShop
from tablewright.profiling import keys
from tablewright.quality import reconciliation, stored_rows
from tablewright.repair.corrections import with_corrections
from tablewright.reports import sales
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse
from tests.support import collect_counter, create_df, get_executed_plan


@pytest.fixture
def outgrown(as_if_large, lone_patch):
    """Return a session in which the small dataset needs more than the configured number of shuffle partitions."""
    lone_patch.setattr(runtime, "INPUT_BYTES_PER_TASK", 256)
    return as_if_large


@pytest.fixture
def outgrown_shop(outgrown, keyed) -> StoredShop:
    return StoredShop(Warehouse(outgrown, keyed.root))


def get_fixed_shuffle_keys(df) -> set[str]:
    """Return the keys of shuffles that use the configured partition count regardless of input size."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), 4\), ", get_executed_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(shuffles)))


def test_partition_count_scales_with_input_size(spark):
    assert [
        runtime.estimate_partitions(spark.range(scale << 20)) for scale in (1, 10, 100)
    ] == [4, 10, 100]


@pytest.mark.parametrize("repeating", ["id % 50", "if(id < 1000, 0, id)"])
def test_only_nearly_unique_column_sets_need_a_full_shuffle(
    spark, lone_patch, repeating
):
    counted_masks = []
    exact_counts = keys._exact_counts
    lone_patch.setattr(
        keys,
        "_exact_counts",
        lambda df, masks: counted_masks.extend(masks) or exact_counts(df, masks),
    )
    df = spark.range(2000).select(
        F.expr("string(id % 1990)").alias("a"),
        F.expr(f"string({repeating})").alias("b"),
    )
    assert collect_counter(
        keys.find_minimal_keys(df), "key_columns", "distinct_count", "record_count"
    ) == {("a", 1990, 2000): 1}
    assert counted_masks == [0b01]


def test_column_sets_are_grouped_by_shared_column_despite_skew(as_if_large):
    df = as_if_large.range(1000).selectExpr(
        "if(id < 900, NULL, id) AS a", "id % 450 AS b", "id % 7 AS c"
    )
    assert list(
        keys._group_by_shared_column([0b011, 0b101, 0b110], {0b001: 10**6})
    ) == [[0b011, 0b101], [0b110]]
    assert keys._exact_counts(df, [0b011, 0b101]) == {0b011: 550, 0b101: 107}


def test_bloom_filter_separates_matching_and_non_matching_keys(spark):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    bloom_filter = key_filter.KeyBloomFilter(
        df.filter("key IS NULL OR key < 100"), "key"
    )
    assert collect_counter(bloom_filter.candidates(df)) == collect_counter(
        df.filter("key IS NULL OR key < 100")
    )
    assert collect_counter(bloom_filter.others(df)) == collect_counter(
        df.filter("key >= 100")
    )


def test_saturated_bloom_filter_does_not_change_load_results(as_if_large, lone_patch):
    lone_patch.setattr(key_filter, "_WORDS", 1)
    orders = as_if_large.range(100).selectExpr(
        "id AS src_row", "id % 80 AS order_id", "'A' || id || ', 2' AS items"
    )
    last_records = collect_counter(
        loads.get_last_records(orders, "order_id"), "src_row", "copies"
    )
    assert last_records == {(row, 1 + row // 80): 1 for row in range(20, 100)}
    lines = loads.order_lines(
        orders, as_if_large.range(70).selectExpr("'a' || id AS article_key")
    )
    assert collect_counter(lines, "src_row", "quantity") == {
        (row, 2): 1 for row in range(70)
    }


def test_blocks_are_compared_as_row_multisets(spark):
    schema = "_block bigint, a int, b int"
    expected = create_df(
        spark, [(1, 1, 2), (1, 3, 4), (2, 5, None), (3, 6, 6), (4, 7, 7)], schema
    )
    stored = create_df(
        spark, [(1, 3, 4), (1, 1, 2), (2, None, 5), *[(3, 6, 6)] * 3], schema
    )
    assert set(
        collect_counter(
            stored_rows._find_mismatched_blocks([(expected, stored)]), "_block"
        )
    ) == {(2,), (3,), (4,)}


def test_filtered_shop_reads_only_selected_orders(keyed):
    shop = StoredShop(keyed)
    predicate = F.col("order_id") == shop.lines().first().order_id
    filtered_shop = shop.narrowed_to(shop.orders().filter(predicate))
    assert collect_counter(filtered_shop.lines()) == collect_counter(
        shop.lines().filter(predicate)
    )
    assert filtered_shop.orders().count() == 1 < shop.orders().count()


def test_top_products_partition_count_scales_with_input(outgrown_shop, keyed):
    top_products = sales.find_top_products(outgrown_shop)
    assert not re.search(
        r"hashpartitioning\(article_key#\d+, order_id#\d+L, 4\)",
        get_executed_plan(top_products),
    )
    assert re.search(
        r"hashpartitioning\(article_key#\d+, order_id#\d+L, \d\d+\)",
        get_executed_plan(top_products),
    )
    assert collect_counter(top_products) == collect_counter(
        sales.find_top_products(StoredShop(keyed))
    )


def test_stored_and_published_tables_use_zstd_compression(keyed, tmp_path):
    catalog.publish_tables(keyed, "compressed_shop", str(tmp_path))
    for folder in (tmp_path, Path(keyed.root)):
        footers = map(pq.read_metadata, folder.rglob("part-*.parquet"))
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_fuzzy_match_joins_on_short_hash_and_filters_collisions(spark, lone_patch):
    left = create_df(spark, [(1, "кот"), (2, "дом")], "ours bigint, name string")
    right = create_df(
        spark,
        [(1, "кит"), (2, "крот"), (3, "лес"), (4, "дом")],
        "theirs bigint, name string",
    )
    lone_patch.setattr(F, "xxhash64", F.length)
    pairs = near_match.find_one_edit_pairs(left, "ours", right, "theirs", "name")
    assert "sha2" not in get_executed_plan(pairs)
    assert collect_counter(pairs) == {(1, 1): 1, (1, 2): 1, (2, 4): 1}


def test_records_without_corrections_bypass_the_join(as_if_large, small_dir):
    staging = Staging.in_folder(as_if_large, small_dir)
    first, *others = staging.rows(ORDER_SHEET).select("src_row", "status").collect()
    schema = "table_name string, src_row int, column_name string, old_value string, new_value string"
    corrections = create_df(
        as_if_large,
        [("stg_orders", first.src_row, "status", first.status, "mended")],
        schema,
    )
    orders = with_corrections(staging, corrections).rows(ORDER_SHEET)
    assert get_executed_plan(orders).index("Union") < get_executed_plan(orders).index(
        "Join"
    )
    assert collect_counter(orders, "src_row", "status") == dict.fromkeys(
        [(first.src_row, "mended"), *map(tuple, others)], 1
    )


def test_orders_absent_from_feed_bypass_upsert_joins(
    spark, keyed, tmp_path, lone_patch
):
    warehouse = Warehouse(spark, str(shutil.copytree(keyed.root, tmp_path / "copy")))
    updated_id, *unchanged_ids = [
        row.order_id for row in keyed.read("sales_orders").collect()
    ]
    record = dict.fromkeys(ORDER_SHEET.feed_types) | {
        "feed_id": 1,
        "exported_at": "2025-01-01",
        "order_no": updated_id,
    }
    record["status"] = keyed.read("order_statuses").first().status_name
    feed_columns = (
        F.lit(record[column]).cast(dtype).alias(column)
        for column, dtype in ORDER_SHEET.feed_types.items()
    )
    joined_ids = set()
    original_candidates = key_filter.KeyBloomFilter.candidates

    def spy_candidates(self, df):
        joined_ids.update(collect_counter(original_candidates(self, df), "order_id"))
        return original_candidates(self, df)

    lone_patch.setattr(key_filter.KeyBloomFilter, "candidates", spy_candidates)
    catch_up.upsert_orders(warehouse, spark.range(1).select(*feed_columns))
    assert joined_ids == {(updated_id,)}
    merged = collect_counter(warehouse.read("sales_orders"), "order_id", "feed_id")
    assert merged == dict.fromkeys(
        [(updated_id, 1), *((order_id, None) for order_id in unchanged_ids)], 1
    )


def test_control_totals_do_not_group_by_month_and_article(outgrown, small, small_dir):
    totals = reconciliation.monthly_totals(Staging.in_folder(outgrown, small_dir))
    assert not re.search(
        r"keys=\[order_month[^]]*article_key", get_executed_plan(totals)
    )
    assert re.search(
        r"hashpartitioning\(article_key#.*, \d\d+\), REPARTITION",
        get_executed_plan(totals),
    )
    assert collect_counter(totals) == collect_counter(
        reconciliation.monthly_totals(small)
    )


def test_rollup_does_not_shuffle_by_category_and_order(outgrown_shop, keyed):
    rollup = sales.category_month_rollup(outgrown_shop)
    assert not re.search(
        r"hashpartitioning\((?=.*category_name)(?=.*order_id)",
        get_executed_plan(rollup),
    )
    assert collect_counter(rollup) == collect_counter(
        sales.category_month_rollup(StoredShop(keyed))
    )


def test_line_facts_partition_count_scales_with_input(outgrown_shop, keyed):
    facts = sales.build_line_facts(outgrown_shop)
    assert get_fixed_shuffle_keys(facts) == set()
    assert collect_counter(facts) == collect_counter(
        sales.build_line_facts(StoredShop(keyed))
    )


def test_order_totals_partition_count_scales_with_input(outgrown_shop, keyed):
    totals = sales.order_totals(outgrown_shop)
    assert get_fixed_shuffle_keys(totals) == set()
    assert collect_counter(totals) == collect_counter(
        sales.order_totals(StoredShop(keyed))
    )
