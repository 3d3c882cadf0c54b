"""Check scan counts on large tables and consistent edge-case handling across code paths. All data is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import key_filter, validation
from tablewright.plans import catch_up, loads, migration, model, second_shop
from tablewright.plans.migration import REJECT_REPORTS, Migration
from tablewright.plans.shop import StoredShop, drop_orphaned_lines
from tablewright.runtime import materialize
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse
from tests import shops
from tests.support import (
    FailingWarehouse,
    Outage,
    collect_counter,
    create_df,
    create_session,
)


class RowReadCounter:
    """Counts the rows read from DataFrames instrumented with ``watched``."""

    def __init__(self, spark: SparkSession):
        self._rows = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._rows.value

    def watched(self, df: DataFrame) -> DataFrame:
        accumulator = self._rows

        def count_row() -> bool:
            accumulator.add(1)
            return True

        return df.filter(
            F.udf(count_row, "boolean", useArrow=False).asNondeterministic()()
        )


class ReadCountingWarehouse(Warehouse):
    """Warehouse that counts the rows read from each named table, with one counter per table in ``meters``."""

    def __init__(self, warehouse: Warehouse, *names: str):
        super().__init__(warehouse.spark, warehouse.root)
        self.meters = {name: RowReadCounter(warehouse.spark) for name in names}

    def read(self, name, only=None) -> DataFrame:
        df = super().read(name, only)
        return self.meters[name].watched(df) if name in self.meters else df


@pytest.fixture
def crowded_filters(lone_patch) -> None:
    """Shrink key filters so that 100 keys saturate them, making nearly all other keys false positives."""
    lone_patch.setattr(key_filter, "_WORDS", 1)


@pytest.mark.parametrize(("broadcast_limit", "passes"), [("64k", 2), ("-1", 3)])
def test_item_lists_are_scanned_twice_if_false_positives_fit_broadcast(
    spark, crowded_filters, broadcast_limit, passes
):
    session = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    read_counter = RowReadCounter(spark)
    edge_cases = [
        (1, "A1, 2"),
        (200, None),
        (201, ""),
        (202, "A2, x, A3"),
        (None, "a4, , A4, 5"),
    ]
    records = [(row, f"A{row}, 2") for row in range(200)] + edge_cases
    orders_df = read_counter.watched(
        create_df(session, records, "src_row bigint, items string")
    )
    articles_df = session.range(10_000).selectExpr(
        "'a' || nullif(id % 70, 0) AS article_key"
    )
    expected = Counter(
        [*((row, 2) for row in range(1, 70)), (1, 2), (None, 0), (None, 5)]
    )
    assert (
        collect_counter(
            loads.order_lines(orders_df, articles_df), "src_row", "quantity"
        )
        == expected
    )
    assert read_counter.rows == passes * len(records)


def test_refresh_scans_stored_lines_at_most_twice_without_data_loss(
    as_if_large, crowded_filters, tmp_path
):
    def make_line(order_id, quantity=1, feed_id=None) -> tuple:
        return None if feed_id else order_id, 1, order_id, "A", quantity, feed_id

    updated_ids = [*range(20, 80), *range(340, 380)]
    records = [
        (order_id, shops.timestamp_at_hour(1), *shops.make_order(str(order_id), "A, 9"))
        for order_id in updated_ids
    ]
    records += [
        records[0],
        (90, shops.timestamp_at_hour(1), *shops.make_order("90", None)),
        (1, shops.timestamp_at_hour(1), *shops.make_order(None, "")),
    ]
    feed_df = Staging.in_folder(
        as_if_large, shops.write_shop(tmp_path, {"order_feed": records})
    ).feed(model.ORDER_SHEET)
    unchanged_lines = [
        make_line(order_id)
        for order_id in (None, 0, 85, *range(400))
        if order_id not in (*updated_ids, 90)
    ]
    stored_lines = [
        *unchanged_lines,
        make_line(20, 9, 20),
        *map(make_line, updated_ids[1:]),
        make_line(90),
    ]
    warehouse = Warehouse(as_if_large, str(tmp_path / "tables"))
    warehouse.save("products", create_df(as_if_large, [("A",)], "article string"))
    warehouse.replace(
        model.LINES_BY_ORDER,
        create_df(as_if_large, stored_lines, model.LINES_BY_ORDER.schema),
    )

    catch_up.refresh_order_lines(warehouse, feed_df.limit(0))
    assert collect_counter(warehouse.read("order_lines")) == Counter(stored_lines)
    counting_warehouse = ReadCountingWarehouse(warehouse, "order_lines")
    catch_up.refresh_order_lines(counting_warehouse, feed_df)
    assert collect_counter(warehouse.read("order_lines")) == Counter(
        unchanged_lines + [make_line(order_id, 9, order_id) for order_id in updated_ids]
    )
    assert counting_warehouse.meters["order_lines"].rows <= 2 * len(stored_lines)


@pytest.mark.parametrize(("broadcast_limit", "passes"), [("64k", 2), ("-1", 3)])
def test_orphan_cleanup_scans_twice_if_false_positives_fit_broadcast(
    spark, crowded_filters, tmp_path, broadcast_limit, passes
):
    session = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    valid_rows = [(row, row, None) for row in (1, *range(100))] + [(500, None, 150)]
    null_key_rows = [(None, 7, None), (7, None, None)]
    orphaned_rows = [(row % 120, row, None) for row in range(100, 200)] + null_key_rows
    warehouse = Warehouse(session, str(tmp_path))
    schema = "order_id bigint, src_row bigint, feed_id bigint"
    warehouse.save(
        "sales_orders", create_df(session, valid_rows + null_key_rows, schema)
    )
    line_columns = {"pair_no": F.lit(1), "article": F.lit("A"), "quantity": F.lit(2)}
    warehouse.replace(
        model.LINES_BY_ORDER,
        create_df(session, valid_rows + orphaned_rows, schema).withColumns(
            line_columns
        ),
    )

    counting_warehouse = ReadCountingWarehouse(warehouse, "order_lines")
    drop_orphaned_lines(counting_warehouse)
    assert collect_counter(
        warehouse.read("order_lines"), "order_id", "src_row", "feed_id"
    ) == Counter(valid_rows)
    assert counting_warehouse.meters["order_lines"].rows == passes * len(
        valid_rows + orphaned_rows
    )


def test_order_id_collisions_are_found_in_one_scan(as_if_large, tmp_path):
    source, target = (
        Warehouse(as_if_large, str(tmp_path / name)) for name in ("other", "stored")
    )
    existing_ids = [(2,), (2,), (5,), (None,), (8,)]
    source.save(
        "sales_orders",
        create_df(as_if_large, [(5,), (3,), (None,), (2,)], "order_id bigint"),
    )
    target.save("sales_orders", create_df(as_if_large, existing_ids, "order_id bigint"))
    counting_warehouse = ReadCountingWarehouse(target, "sales_orders")
    id_mapping_df = second_shop._ShopMerger(
        "shop", source, counting_warehouse
    )._order_numbers()
    assert collect_counter(id_mapping_df) == Counter(
        [(2, 9), (3, 3), (5, 10), (None, None)]
    )
    # One scan finds the collisions and the other finds the maximum order ID.
    assert counting_warehouse.meters["sales_orders"].rows == 2 * len(existing_ids)


def test_filtered_shop_scans_orders_and_lines_once(as_if_large, keyed):
    counting_warehouse = ReadCountingWarehouse(
        Warehouse(as_if_large, keyed.root), "sales_orders", "order_lines"
    )
    shop = StoredShop(counting_warehouse).narrowed_to(
        create_df(as_if_large, [(1,), (1,), (None,)], "order_id bigint")
    )
    assert collect_counter(
        shop.orders().join(shop.lines(), "order_id"), "order_id", "article", "quantity"
    ) == {(1, "B", 6): 1}
    assert [
        read_counter.rows for read_counter in counting_warehouse.meters.values()
    ] == [keyed.read(name).count() for name in counting_warehouse.meters]


def test_resumed_migration_materializes_only_shared_validation_results(
    spark, lone_patch, tmp_path
):
    orders = shops.SMALL_SHOP["stg_orders"]
    orders = [
        *orders,
        orders[0],
        (7, *[None] * 8),
        (8, *[""] * 8),
        (9, *shops.make_order("x", "A", status=" Lost ")),
    ]
    staging = Staging.in_folder(
        spark, shops.write_shop(tmp_path, shops.SMALL_SHOP | {"stg_orders": orders})
    )
    baseline, resumed = (
        Warehouse(spark, str(tmp_path / name)) for name in ("whole", "resumed")
    )
    Migration(staging, baseline).run()

    read_counter = RowReadCounter(spark)
    for module in (validation, migration):
        lone_patch.setattr(
            module, "materialize", lambda df: read_counter.watched(materialize(df))
        )
    with pytest.raises(Outage):
        Migration(staging, FailingWarehouse(resumed, "products")).run()
    assert all(map(resumed.exists, REJECT_REPORTS))
    Migration(staging, resumed).resume()
    # One scan produces the statuses and the other produces the rejected orders.
    assert read_counter.rows == 2 * len(orders)
    assert set(collect_counter(resumed.read("order_statuses"), "status_name")) == {
        ("",),
        ("Lost",),
        ("New",),
    }
    assert all(
        collect_counter(resumed.read(name)) == collect_counter(baseline.read(name))
        for name in model.TABLES + REJECT_REPORTS
    )
