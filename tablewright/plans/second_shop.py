"""Merge another shop's exports into an already populated warehouse.

The source shop is first migrated separately. Roles, lookup values and products that already exist in
the target are reused, and everything else is appended with unused keys. Source-to-target key mappings
are persisted before rows are appended, and each table records which shops have been merged into it.
This makes the merge idempotent: a rerun completes an interrupted merge and never appends a row twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.frames import union_all
from tablewright.operators.joins import join_lookups
from tablewright.operators.key_filter import KeyBloomFilter
from tablewright.operators.lookups import Lookup, get_next_id
from tablewright.operators.ordering import number_rows
from tablewright.plans import model
from tablewright.plans.catch_up import extend_lookup
from tablewright.plans.migration import REJECT_REPORTS, Migration, stage
from tablewright.plans.model import LOOKUP_SHEETS, SHEETS, TABLE_KEYS
from tablewright.plans.shop import require_unique_keys, get_active_lines
from tablewright.runtime import (
    run_concurrently,
    materialize,
    scratch_dir,
    scratch_scope,
)
from tablewright.sources.csv_import import (
    UNMATCHED_FILES,
    Delivery,
    default_patterns,
    problems_table,
)
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Table, Warehouse

_REPORTS = (
    *REJECT_REPORTS,
    UNMATCHED_FILES.name,
    *(problems_table(sheet).name for sheet in SHEETS),
)


def merge_shop(
    folder: str, warehouse: Warehouse, patterns: Mapping[str, str] | None = None
) -> str:
    """Append the shop whose CSV files are in ``folder`` to tables that were migrated with unique keys.

    Args:
        patterns: File name patterns by sheet, as for a ``Delivery``. By default files are named after their sheets.

    Returns:
        A shop name derived from a hash of its records. Its key mappings are stored as ``<name>_<table>_keys``,
        with ``source_id`` and ``merged_id``, and its reject reports as ``<name>_<report>``.
    """
    require_unique_keys(warehouse, "products", "sales_orders")
    spark = warehouse.spark
    with scratch_scope():
        source_warehouse = Warehouse(spark, scratch_dir(spark, "shop"))
        delivery = Delivery.in_folder(
            spark,
            folder,
            SHEETS,
            default_patterns(SHEETS) if patterns is None else patterns,
        )
        staging = stage(delivery, source_warehouse)
        shop_name = _name_from_content_hash(staging)
        if shop_name not in warehouse.labels("order_lines"):
            Migration(staging, source_warehouse, unique_keys=True).run()
            _ShopMerger(shop_name, source_warehouse, warehouse).run()
    return shop_name


def get_key_mapping(warehouse: Warehouse, shop_name: str, table_name: str) -> DataFrame:
    """Return the ``source_id`` to ``merged_id`` mapping for one table of a merged shop."""
    return warehouse.read(f"{shop_name}_{table_name}_keys")


def _name_from_content_hash(staging: Staging) -> str:
    records = union_all(
        staging.rows(sheet).select(F.to_json(F.struct("*")).alias("record"))
        for sheet in SHEETS
    )
    return f"shop_{(records.agg(F.bit_xor(F.xxhash64('record'))).first()[0] or 0) % 2**64:016x}"


class _ShopMerger:
    def __init__(self, shop_name: str, source: Warehouse, target: Warehouse):
        self._shop = shop_name
        self._other = source
        self._stored = target

    def run(self) -> None:
        mapping_builders = {
            lookup.table: partial(self._member_ids, lookup) for lookup in LOOKUP_SHEETS
        }
        mapping_builders |= {
            name: partial(self._raised_ids, name) for name in ("pickup_points", "users")
        }
        builders = {
            f"{name}_keys": build_df
            for name, build_df in (
                mapping_builders | {"sales_orders": self._order_numbers}
            ).items()
        }
        builders |= {name: partial(self._other.read, name) for name in _REPORTS}
        run_concurrently(
            self._stored.spark,
            [
                partial(self._keep, name, build_df)
                for name, build_df in builders.items()
            ],
        )

        read_source = self._other.read
        read_target = self._stored.read
        new_products = read_source("products").join(
            read_target("products"), "article_key", "left_anti"
        )
        parent_table_tasks = [
            partial(
                self._append,
                model.PICKUP_POINTS,
                read_source("pickup_points"),
                "pickup_points",
            ),
            partial(self._append, model.USERS, read_source("users"), "users"),
            partial(
                self._append,
                model.UNIQUE_PRODUCTS,
                new_products,
                *model.PARENTS["products"],
            ),
        ]
        run_concurrently(self._stored.spark, parent_table_tasks)
        self._append(
            model.UNIQUE_ORDERS,
            read_source("sales_orders"),
            "sales_orders",
            *model.PARENTS["sales_orders"],
        )
        self._append(
            model.LINES_BY_ORDER, get_active_lines(self._other), "sales_orders"
        )

    def _keep(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        if not self._stored.exists(f"{self._shop}_{name}"):
            self._stored.save(f"{self._shop}_{name}", build_df())

    def _member_ids(self, lookup: Lookup) -> DataFrame:
        names = self._other.read(lookup.table).withColumnRenamed(
            lookup.name, lookup.column
        )
        extend_lookup(self._stored, lookup, names)
        source_ids, merged_ids = (
            warehouse.read(lookup.table)
            .select(lookup.key_of(lookup.name), lookup.id)
            .toDF("name", id_column)
            for warehouse, id_column in (
                (self._other, "source_id"),
                (self._stored, "merged_id"),
            )
        )
        return source_ids.join(merged_ids, "name").drop("name")

    def _raised_ids(self, table_name: str) -> DataFrame:
        key = TABLE_KEYS[table_name]
        offset_id = F.col(key) + (get_next_id(self._stored.read(table_name), key) - 1)
        return (
            self._other.read(table_name)
            .select(key, offset_id)
            .toDF("source_id", "merged_id")
        )

    def _order_numbers(self) -> DataFrame:
        """Map order ids, renumbering only conflicting ones, in ascending order after the maximum id of both shops."""
        source_ids, target_ids = (
            warehouse.read("sales_orders").select("order_id")
            for warehouse in (self._other, self._stored)
        )
        next_id = get_next_id(source_ids.union(target_ids), "order_id")
        target_ids = KeyBloomFilter(source_ids, "order_id").candidates(target_ids)
        has_conflict = target_ids.filter(
            F.col("order_id") == F.col("source_id").outer()
        ).exists()
        flagged_ids = materialize(
            source_ids.toDF("source_id").withColumn("clashes", has_conflict)
        )
        conflicts = flagged_ids.filter("clashes").select("source_id")
        unchanged = flagged_ids.filter("NOT clashes").select(
            "source_id", F.col("source_id").alias("merged_id")
        )
        renumbered = (
            []
            if conflicts.isEmpty()
            else [number_rows(conflicts, ["source_id"], "merged_id", next_id)]
        )
        return union_all([unchanged, *renumbered])

    def _append(self, table: Table, df: DataFrame, *remapped_tables: str) -> None:
        """Append idempotently, applying the key mappings of ``remapped_tables``. Unmapped ids become null."""
        if self._shop in self._stored.labels(table.name):
            return
        tables_by_key = {TABLE_KEYS[name]: name for name in remapped_tables}
        mappings = {
            key: get_key_mapping(self._stored, self._shop, name).toDF(key, name)
            for key, name in tables_by_key.items()
        }
        joined = join_lookups(df, mappings, "left", spread_by=df.columns)
        remapped = joined.withColumns(
            {key: F.col(name) for key, name in tables_by_key.items()}
        )
        self._stored.append(table, remapped, **{self._shop: True})
