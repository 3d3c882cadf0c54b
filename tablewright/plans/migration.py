"""Migrate four flat exports into ten normalized tables and their reject reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.frames import count_rows, create_literal_df
from tablewright.operators.lookups import Lookup, resolve
from tablewright.operators.validation import MALFORMED, ValidationResult
from tablewright.plans import loads, model
from tablewright.plans.model import (
    ORDER_SHEET,
    POINT_SHEET,
    PRODUCT_SHEET,
    SHEETS,
    TABLE_KEYS,
    TABLES,
    USER_SHEET,
)
from tablewright.quality import rejects
from tablewright.runtime import run_concurrently, materialize, memoize, scratch_scope
from tablewright.sources.csv_import import UNMATCHED_FILES, Delivery, default_patterns
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Journal, Table, Warehouse

log = logging.getLogger(__name__)

REJECTED_RECORDS = {
    "rejected_users": USER_SHEET,
    "rejected_products": PRODUCT_SHEET,
    "rejected_orders": ORDER_SHEET,
}
REJECT_REPORTS = (*REJECTED_RECORDS, "rejected_order_lines")

# Each load depends only on tables from earlier stages, so loads within a stage run concurrently.
_LOAD_STAGES = (
    ("roles", "categories", "manufacturers", "suppliers", "pickup_points"),
    ("order_statuses", "users", "products"),
    ("sales_orders", "order_lines"),
)


def read_lookup_tables(
    warehouse: Warehouse, *lookups: Lookup
) -> dict[Lookup, DataFrame]:
    """Read each lookup's table from the warehouse."""
    return {lookup: warehouse.read(lookup.table) for lookup in lookups}


class Migration:
    """Loads ``staging`` into ``warehouse``.

    By default the tables mirror the export: duplicate articles and order numbers are kept, and an
    order is loaded once per matching client. With ``unique_keys``, only the last record for each
    article and order number is kept, which allows later exports to be upserted.
    """

    def __init__(
        self, staging: Staging, warehouse: Warehouse, unique_keys: bool = False
    ):
        self.staging = staging
        self.warehouse = warehouse
        self.unique_keys = unique_keys
        self._runs = Journal(warehouse.spark, f"{warehouse.root}/_runs")

    def run(self) -> None:
        """Overwrite all tables. Malformed records go to the reject reports without failing the run."""
        self.staging.check(SHEETS)
        self.load(TABLES + REJECT_REPORTS, run=self._begin_run(resuming=False))

    def resume(self) -> None:
        """Write only the tables that the last migration did not complete, regardless of how it ended."""
        self.staging.check(SHEETS)
        last_run = self._runs.latest()
        if last_run and last_run["unique_keys"] != self.unique_keys:
            raise ValueError(
                f"the migration was begun with unique_keys={last_run['unique_keys']}"
            )
        pending_tables = [
            name
            for name in TABLES + REJECT_REPORTS
            if self.written_by(name) < last_run.get("begun_by", 1)
        ]
        if pending_tables:
            self.load(pending_tables, run=self._begin_run(resuming=True))

    def run_strict(self) -> DataFrame:
        """Stop at the first table with a malformed value, and report each table's ``outcome``.

        That table and all later ones are left absent, even if an earlier run wrote them.
        """
        self.staging.check(SHEETS)
        run_id = self._begin_run(resuming=False)
        self.load(REJECTED_RECORDS, run=run_id)
        bad_row_counts = {
            "products": self._bad_rows("rejected_products"),
            "sales_orders": self._bad_rows("rejected_orders"),
        }
        stop_index = next(
            (step for step, name in enumerate(TABLES) if bad_row_counts.get(name)),
            len(TABLES),
        )
        pending_tables = (*TABLES, "rejected_order_lines")
        tables_to_load = (
            pending_tables if stop_index == len(TABLES) else TABLES[:stop_index]
        )
        for name in pending_tables[len(tables_to_load) :]:
            self.warehouse.withdraw(name)
        self.load(tables_to_load, run=run_id)
        outcomes = ["loaded"] * stop_index + ["failed"] + ["skipped"] * len(TABLES)
        report = create_literal_df(
            self.warehouse.spark,
            [
                (name, step + 1, outcomes[step], bad_row_counts.get(name, 0))
                for step, name in enumerate(TABLES)
            ],
            {
                "table_name": "string",
                "step_no": "int",
                "outcome": "string",
                "bad_rows": "bigint",
            },
        )
        return report.join(
            self.warehouse.row_counts(TABLES[:stop_index]), "table_name", "left"
        )

    def written_by(self, name: str) -> int:
        """Return the id of the run that wrote a table, or 0 if the table does not exist."""
        return self.warehouse.labels(name).get("run", 0)

    def load(self, names: Collection[str], **labels) -> None:
        """Overwrite the given tables in dependency order. Any other tables they reference must already exist."""
        builder = _TableBuilder(self.staging, self.warehouse, self.unique_keys, names)

        def load_table(name: str) -> None:
            self.warehouse.replace(*builder.of(name), **labels)
            log.info("loaded %s", name)

        def build_tasks(group: Collection[str]) -> list[Callable[[], None]]:
            return [partial(load_table, name) for name in group if name in names]

        def run_load_stages() -> None:
            try:
                for stage_tables in _LOAD_STAGES:
                    run_concurrently(self.warehouse.spark, build_tasks(stage_tables))
            finally:
                # Write reports even if the run fails. This one runs last to reuse the order line validation results.
                run_concurrently(
                    self.warehouse.spark, build_tasks(["rejected_order_lines"])
                )

        with scratch_scope():
            run_concurrently(
                self.warehouse.spark, [run_load_stages, *build_tasks(REJECTED_RECORDS)]
            )

    def _begin_run(self, resuming: bool) -> int:
        last_run = self._runs.latest()
        run_id = last_run.get("run", 0) + 1
        initial_run_id = last_run.get("begun_by", run_id) if resuming else run_id
        self._runs.add(
            {"run": run_id, "begun_by": initial_run_id, "unique_keys": self.unique_keys}
        )
        return run_id

    def _bad_rows(self, report_name: str) -> int:
        """Count rejects that fail a strict load: invalid values or keys. A missing lookup name only drops its record."""
        return (
            self.warehouse.read(report_name)
            .filter(F.col("reason").isin(MALFORMED, "missing_order_no"))
            .count()
        )


class _TableBuilder:
    """Builds the DataFrames for a set of tables that are loaded together.

    Orders are by far the largest sheet, so their records and items are validated once and the results are
    shared by the tables and reject reports that need them. Results used by only one load, as in a run
    that stops early or is resumed, are not materialized.
    """

    def __init__(
        self,
        staging: Staging,
        warehouse: Warehouse,
        unique_keys: bool,
        names: Collection[str],
    ):
        self._staging = staging
        self._warehouse = warehouse
        self._unique_keys = unique_keys
        self._names = set(names)
        self._orders = memoize(self._judge_orders)
        self._stored_entries: DataFrame | None = None

    def of(self, name: str) -> tuple[Table, DataFrame]:
        match name:
            case "roles":
                return model.ROLES, create_literal_df(
                    self._warehouse.spark, model.ROLE_NAMES.items(), model.ROLES.columns
                )
            case "order_statuses" if "sales_orders" in self._names:
                return model.lookup_table(model.STATUS), model.STATUS.extract(
                    self._orders().carried
                )
            case "pickup_points":
                return model.PICKUP_POINTS, loads.pickup_points(
                    self._staging.rows(POINT_SHEET)
                )
            case "users":
                return model.USERS, loads.assign_user_ids(
                    self._staging.rows(USER_SHEET)
                )
            case "products":
                return self._products()
            case "sales_orders":
                return self._sales_orders()
            case "order_lines":
                return (
                    model.LINES_BY_ORDER if self._unique_keys else model.ORDER_LINES
                ), self._order_lines()
            case "rejected_orders" if "sales_orders" in self._names:
                rejected = self._orders().rejected
                return Table.like(name, rejected), rejected
            case _ if sheet := REJECTED_RECORDS.get(name):
                rejected = rejects.get_rejected_records(
                    self._staging.rows(sheet), sheet
                )
                return Table.like(name, rejected), rejected
            case "rejected_order_lines":
                validated_lines = self._stored_entries or rejects.validate_order_lines(
                    self._staging
                )
                return model.REJECTED_LINES, validated_lines.filter(
                    F.isnotnull("reason")
                )
        lookup = next(lookup for lookup in model.LOOKUP_SHEETS if lookup.table == name)
        return model.lookup_table(lookup), lookup.extract(
            self._staging.rows(model.LOOKUP_SHEETS[lookup])
        )

    def _products(self) -> tuple[Table, DataFrame]:
        staged = self._staging.rows(PRODUCT_SHEET)
        if self._unique_keys:
            table = model.UNIQUE_PRODUCTS
            records = loads.get_last_records(
                loads.get_keyed_products(staged), "article_key"
            )
        else:
            table = model.PRODUCTS
            records = model.PRODUCT_RULES.accepted(staged)
        return table, resolve(
            records,
            read_lookup_tables(self._warehouse, *model.PRODUCT_LOOKUPS),
            spread_by=["src_row"],
        )

    def _sales_orders(self) -> tuple[Table, DataFrame]:
        users = self._warehouse.read("users")
        if self._unique_keys or self._names & {"order_statuses", "rejected_orders"}:
            accepted = source = self._orders().accepted
        else:
            source = self._staging.rows(ORDER_SHEET)
            accepted = model.ORDER_RULES.accepted(source)
        orders = resolve(
            accepted,
            read_lookup_tables(self._warehouse, model.STATUS),
            spread_by=["src_row"],
        )
        if self._unique_keys:
            return model.UNIQUE_ORDERS, loads.join_first_matching_client(
                loads.get_last_records(orders, "order_id"), users, source
            )
        return model.SALES_ORDERS, loads.join_all_matching_clients(
            orders, users, source
        )

    def _order_lines(self) -> DataFrame:
        if "rejected_order_lines" in self._names:
            self._stored_entries = materialize(
                rejects.validate_order_lines(self._staging)
            )
            return self._stored_entries.filter(F.isnull("reason"))
        orders = loads.with_order_id(self._staging.rows(ORDER_SHEET))
        return loads.order_lines(
            orders, loads.get_known_articles(self._warehouse.read("products"))
        )

    def _judge_orders(self) -> ValidationResult:
        return model.ORDER_RULES.split(
            self._staging.rows(ORDER_SHEET), "src_row", "client_name", "status"
        )


def import_files(folder: str, warehouse: Warehouse) -> Staging:
    """Stage the files named after the four sheets and report any rejected input."""
    with scratch_scope():
        return stage(
            Delivery.in_folder(
                warehouse.spark, folder, SHEETS, default_patterns(SHEETS)
            ),
            warehouse,
        )


def stage(delivery: Delivery, warehouse: Warehouse) -> Staging:
    """Stage a delivery, overwriting the staging tables and the reports of import errors and unmatched files."""
    tasks = [
        lambda: delivery.stage(warehouse),
        lambda: warehouse.replace(UNMATCHED_FILES, delivery.stray_files()),
    ]
    run_concurrently(warehouse.spark, tasks)
    return Staging(warehouse.read)


def migrate_files(folder: str, warehouse: Warehouse, unique_keys: bool = False) -> None:
    """Run the end-to-end migration from a folder of CSV exports to the ten tables."""
    Migration(import_files(folder, warehouse), warehouse, unique_keys).run()


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` and distinct key count for each of the ten stored tables."""

    def select_keys(name: str) -> DataFrame:
        numeric_key, text_key = (
            (F.lit(0), F.lower("article"))
            if name == "products"
            else (TABLE_KEYS[name], F.lit(""))
        )
        return warehouse.read(name).select(numeric_key, text_key).toDF("number", "text")

    return count_rows(
        {name: select_keys(name) for name in TABLES},
        F.count_distinct("number", "text").alias("key_count"),
    )
