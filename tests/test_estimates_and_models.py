"""Test jobs that have no exact expected output using error bounds, holdout accuracy and lossless decomposition."""

from __future__ import annotations

from collections import Counter
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import profiling, repair
from tablewright.jobs.expected import build_expected_sql
from tablewright.operators.sketches import estimate_distinct_counts
from tablewright.profiling import normal_form
from tablewright.profiling.cells import Cells
from tablewright.profiling.dependencies import find_foreign_key_candidates
from tablewright.profiling.keys import verify_keys
from tests import shops
from tests.support import collect_counter, connect_duckdb, create_df, collect_dict


@pytest.fixture(params=["sample", "untidy", "empty"])
def folder(request, sample_data, untidy_dir, empty_dir) -> str:
    return {
        "sample": str(sample_data / "sf0.1"),
        "untidy": untidy_dir,
        "empty": empty_dir,
    }[request.param]


def run_duckdb_query(data_dir, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_distinct_estimates_are_within_five_percent(spark, folder):
    estimates = {
        tuple(row[:2]): row
        for row in profiling.approx_distinct_values(spark, folder).collect()
    }
    exact = run_duckdb_query(folder, build_expected_sql("column_profile"))
    assert len(estimates) == len(exact) == 26
    for table, column, row_count, null_count, _, _, distinct_count, _, _ in exact:
        assert (
            estimates[table, column].value_count
            == row_count - null_count
            >= estimates[table, column].distinct_estimate
        )
        assert estimates[table, column].distinct_estimate == pytest.approx(
            distinct_count, rel=0.05
        )


def test_distinct_estimates_do_not_depend_on_partitioning(spark):
    def estimate(num_partitions: int) -> int:
        df = spark.range(0, 300_000, numPartitions=num_partitions).selectExpr(
            "'all' AS key", "id % 90001 AS value"
        )
        return estimate_distinct_counts(df, ["key"], "value").first().distinct_estimate

    assert estimate(1) == estimate(3) == estimate(40)


def test_reports_all_hot_keys_and_no_rare_keys(spark, folder):
    values_by_key = {"client_name": [], "pickup_point": [], "article": []}
    for client, point, items in run_duckdb_query(
        folder, "SELECT client_name, pickup_point, items FROM stg_orders"
    ):
        values_by_key["client_name"].append(client or "")
        values_by_key["pickup_point"].append(point or "")
        values_by_key["article"] += [
            token[:100] for token in (items or "").split(",")[::2]
        ]
    reported = profiling.approx_hot_join_keys(spark, folder).collect()
    for name, values in values_by_key.items():
        counts = Counter(filter(None, (value.strip(" ").lower() for value in values)))
        total, hot_keys = counts.total(), {
            row.key_value: row for row in reported if row.key_name == name
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(hot_keys)
        for value, row in hot_keys.items():
            assert row.total_count == total
            assert (
                counts[value]
                >= 0.005 * total
                >= abs(row.count_estimate - counts[value])
            )


def test_finds_foreign_keys_across_more_than_64_columns(spark):
    wide_df = spark.range(3).selectExpr(
        "id AS src_row", *(f"concat('{n}-', id) AS c{n}" for n in range(70))
    )
    cells = Cells(
        {
            "wide": wide_df,
            "narrow": wide_df.filter("src_row = 0").select("src_row", "c63", "c69"),
        }
    )
    candidates = collect_counter(
        find_foreign_key_candidates(cells),
        "child_table",
        "child_column",
        "parent_column",
    )
    assert candidates == Counter([("narrow", "c63", "c63"), ("narrow", "c69", "c69")])


@pytest.mark.parametrize("estimate", [0, 10**6])
def test_key_verification_is_exact_despite_inaccurate_estimates(spark, estimate):
    df = spark.range(60).selectExpr(
        "id % 6 AS a", "id % 20 AS b", "id div 3 AS c", "0 AS d", "id AS e"
    )
    verified_keys = verify_keys(df, dict.fromkeys(range(32), estimate), needed=60)
    assert verified_keys == {0b00011: 60, 0b00101: 60, 0b00110: 60, 0b10000: 60}


def test_category_holdout_accuracy_is_at_least_70_percent(spark, sample_data):
    predictions = repair.predict_missing_categories(
        spark, str(sample_data / "sf0.01")
    ).collect()
    assert (
        mean(
            row.actual_category == row.predicted_category
            for row in predictions
            if row.actual_category
        )
        >= 0.7
    )


def test_predicted_categories_come_from_training_rows_only(spark, tmp_path):
    def make_product_row(
        src_row: int, title: str | None, category: str | None
    ) -> tuple:
        return (
            src_row,
            None,
            title,
            None,
            None,
            None,
            None,
            category,
            None,
            None,
            None,
            None,
        )

    train_rows = [
        make_product_row(1, "red kite", " Kites"),
        make_product_row(2, "red drum", "Drums"),
        make_product_row(3, "big drum", "drums"),
    ]
    test_rows = [
        make_product_row(5, "big kite", "Secret"),
        make_product_row(6, "BIG KITE", " "),
        make_product_row(7, None, None),
    ]
    test_rows.append(make_product_row(8, "a kite", None))
    data_dir = shops.write_shop(tmp_path, {"stg_products": train_rows + test_rows})
    predictions = collect_dict(
        repair.predict_missing_categories(spark, data_dir),
        "src_row",
        "predicted_category",
    )
    assert predictions[5] == predictions[6] != "secret"
    assert (len(predictions), predictions[7], predictions[8]) == (4, "drums", "kites")

    data_dir = shops.write_shop(tmp_path, {"stg_products": test_rows})
    assert collect_counter(
        repair.predict_missing_categories(spark, data_dir), "predicted_category"
    ) == {(None,): 4}


def test_delivery_estimates_outperform_median_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    durations_sql = f"SELECT delivery_date - order_date AS days FROM ({build_expected_sql('dedupe_orders')})"
    median_days = median(
        days
        for (days,) in run_duckdb_query(
            data_dir, f"{durations_sql} WHERE days >= 0 AND order_id % 5 <> 0"
        )
    )
    holdout = (
        repair.estimate_delivery_days(spark, data_dir)
        .dropna(subset=["actual_days"])
        .collect()
    )
    mae = mean(abs(row.predicted_days - row.actual_days) for row in holdout)
    assert mae <= 0.75 * mean(abs(median_days - row.actual_days) for row in holdout)


def test_non_training_orders_get_estimates_even_without_pickup_point(
    as_if_large, untidy_dir
):
    durations_sql = f"SELECT order_id, delivery_date - order_date AS days FROM ({build_expected_sql('dedupe_orders')})"
    expected_sql = f"{durations_sql} WHERE order_date IS NOT NULL AND (days IS NULL OR days >= 0 AND order_id % 5 = 0)"
    estimates = repair.estimate_delivery_days(as_if_large, untidy_dir).collect()
    assert Counter(tuple(row[:2]) for row in estimates) == Counter(
        run_duckdb_query(untidy_dir, expected_sql)
    )
    assert all(row.predicted_days >= 0 for row in estimates)


def test_holdout_deliveries_do_not_leak_into_training(spark, tmp_path):
    data_dir = shops.write_shop(
        tmp_path, shops.SMALL_SHOP | {"stg_orders": [(1, *shops.make_order("5", None))]}
    )
    assert collect_counter(repair.estimate_delivery_days(spark, data_dir)) == {
        (5, 4, None): 1
    }


def test_infers_shop_schema_from_values_only(spark, sample_data):
    proposed_schema = profiling.propose_normal_form(
        spark, str(sample_data / "sf0.01")
    ).collect()
    table_kinds = {row.table_name: row.table_kind for row in proposed_schema}
    columns = {f"{row.table_name}.{row.column_name}": row for row in proposed_schema}
    lookups = [
        "users_role_name",
        "orders_status",
        "products_category",
        "products_manufacturer",
        "products_supplier",
    ]
    assert all(table_kinds[f"stg_{lookup}"] == "lookup" for lookup in lookups)
    assert [name for name, kind in table_kinds.items() if kind == "bridge"] == [
        "stg_orders_items"
    ]
    assert columns["stg_orders_items.item"].refers_to == "stg_products.article"
    assert columns["stg_orders.client_name"].refers_to == "stg_users.full_name"
    assert columns["stg_orders.pickup_point"].refers_to == "stg_points.position"
    assert columns["stg_points.position"].column_role == "candidate_key"
    assert columns["stg_orders.receive_code"].refers_to is None
    assert columns["stg_orders.order_date"].data_type == "date"
    assert columns["stg_points.postal_code"].data_type == "string"


def test_normalized_tables_join_back_to_the_flat_table(spark, warehouse):
    rows = [
        (
            n,
            [None, "big", "small"][n % 3],
            str(n % 9) if n else "none",
            f"a{n}, 1, b, {n}",
        )
        for n in range(60)
    ]
    tables = {
        "flat": create_df(
            spark, rows, "src_row bigint, size string, age string, parts string"
        )
    }
    normal_form.split_tables(
        tables, "src_row", normal_form.plan_columns(Cells(tables)), warehouse
    )
    pairs = F.sort_array(
        F.collect_list(
            F.struct("pair_no", F.concat_ws(", ", "item", "quantity").alias("text"))
        )
    )
    rebuilt = (
        warehouse.read("flat")
        .join(warehouse.read("flat_size"), "size_id", "left")
        .join(
            warehouse.read("flat_parts")
            .groupBy("src_row")
            .agg(pairs["text"].alias("parts")),
            "src_row",
        )
        .join(warehouse.read("unconverted_cells"), "src_row", "left")
        .selectExpr(
            "src_row",
            "size_name",
            "coalesce(string(age), raw_value)",
            "array_join(parts, ', ')",
        )
    )
    assert collect_counter(rebuilt) == Counter(rows)
