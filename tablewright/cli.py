"""Command-line interface: run ``python -m tablewright <command>``, or pass ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.registry import get_all_jobs
from tablewright.plans import catalog, catch_up, publishing
from tablewright.plans.delivery import ingest_delivery
from tablewright.plans.extracts import flat_orders
from tablewright.plans.migration import Migration, summarize_tables
from tablewright.plans.model import ORDER_SHEET, SHEETS, USER_SHEET
from tablewright.plans.second_shop import merge_shop
from tablewright.plans.shop import StoredShop
from tablewright.quality import reconciliation
from tablewright.quality.constraints import check_referential_integrity
from tablewright.quality.stored_rows import write_differences
from tablewright.repair.corrections import with_corrections
from tablewright.sources.csv_export import write_sheet
from tablewright.sources.database import URL_SETTING, Database
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse

_PREVIEW_ROWS = 50


def _show_preview(df: DataFrame) -> None:
    df.drop(*USER_SHEET.secret).show(_PREVIEW_ROWS, truncate=60)


def _get_file_patterns(options: argparse.Namespace) -> dict[str, str]:
    return {
        sheet.name: pattern
        for sheet in SHEETS
        if (pattern := getattr(options, sheet.name))
    }


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate the four flat exports into ten normalized tables."""
    warehouse = Warehouse(spark, options.warehouse)
    migrate = partial(_run_migration, warehouse, options)
    if options.csv or _get_file_patterns(options):
        report = ingest_delivery(
            options.source, warehouse, _get_file_patterns(options), migrate
        )
        _show_preview(report.refused_files.orderBy("file_name"))
        _show_preview(
            report.lines.groupBy("sheet", "outcome").count().orderBy("sheet", "outcome")
        )
        if report.missing_sheets:
            raise SystemExit(
                f"nothing was migrated: there is no file for {', '.join(report.missing_sheets)}"
            )
    else:
        migrate(Staging.in_folder(spark, options.source))
    _show_preview(summarize_tables(warehouse).orderBy("table_name"))


def _run_migration(
    warehouse: Warehouse, options: argparse.Namespace, staging: Staging
) -> None:
    if options.corrections:
        staging = with_corrections(
            staging, warehouse.spark.read.parquet(options.corrections)
        )
    migration = Migration(staging, warehouse, options.unique_keys)
    if options.strict:
        report = migration.run_strict().orderBy("step_no")
        _show_preview(report)
        if failed_step := report.filter("outcome = 'failed'").first():
            raise SystemExit(
                f"{failed_step.table_name} was not loaded: {failed_step.bad_rows} rows are malformed"
            )
    elif options.resume:
        migration.resume()
    else:
        migration.run()


def _merge_shop(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the CSV exports of another shop to the migrated tables."""
    warehouse = Warehouse(spark, options.warehouse)
    print(
        f"key maps and reject reports: {merge_shop(options.source, warehouse, _get_file_patterns(options))}_*"
    )
    _show_preview(summarize_tables(warehouse).orderBy("table_name"))


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the stored tables with the export, by control totals and row by row."""
    warehouse = Warehouse(spark, options.warehouse)
    staging = (
        Staging.in_folder(spark, options.staged)
        if options.staged
        else Staging(warehouse.read)
    )
    _show_preview(reconciliation.load_balance(staging, warehouse).orderBy("table_name"))
    _show_preview(
        reconciliation.monthly_totals(staging, warehouse).orderBy("order_month")
    )
    if mismatch_count := write_differences(
        staging, warehouse, options.differences
    ).count():
        raise SystemExit(
            f"{mismatch_count} keys differ; they are listed in {options.differences}"
        )


def _publish_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the migrated tables to the Spark catalog as plain Parquet directories."""
    catalog.publish_tables(
        Warehouse(spark, options.warehouse), options.namespace, options.location
    )
    _show_preview(
        catalog.describe_published_columns(spark, options.namespace).orderBy(
            "table_name", "column_no"
        )
    )


def _merge_incremental_feeds(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the incremental feeds into the migrated tables."""
    warehouse = Warehouse(spark, options.warehouse)
    catch_up.apply_feeds(Staging.in_folder(spark, options.feeds), warehouse)
    if options.relink:
        catch_up.backfill_order_clients(warehouse)
    _show_preview(summarize_tables(warehouse).orderBy("table_name"))


def _check_foreign_keys(spark: SparkSession, options: argparse.Namespace) -> None:
    """Verify every foreign key of the migrated tables."""
    _show_preview(check_referential_integrity(Warehouse(spark, options.warehouse)))


def _export_orders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the migrated orders to a new directory in the order sheet's CSV format."""
    write_sheet(
        flat_orders(StoredShop(Warehouse(spark, options.warehouse))),
        ORDER_SHEET,
        options.folder,
    )


def _publish_to_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync the migrated tables to the database configured by spark.tablewright.database.* settings."""
    database = Database.configured(spark)
    if database is None:
        raise SystemExit(f"set {URL_SETTING} to the JDBC address of the database")
    _show_preview(
        publishing.publish(Warehouse(spark, options.warehouse), database).orderBy(
            "step_no"
        )
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a directory of Parquet inputs."""
    result_df = get_all_jobs()[options.job](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show_preview(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright")
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, action: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    migrate = add_command("migrate", _migrate, "source", "warehouse")
    migrate.add_argument(
        "--csv",
        action="store_true",
        help="the source holds CSV files, not staging tables",
    )
    migrate.add_argument(
        "--unique-keys",
        action="store_true",
        help="keep one row per article and order number",
    )
    migrate.add_argument(
        "--corrections",
        help="a Parquet table of cell changes to apply to the source first",
    )
    mode = migrate.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict",
        action="store_true",
        help="stop at the first load with a malformed value",
    )
    mode.add_argument(
        "--resume", action="store_true", help="finish a migration that stopped midway"
    )

    for import_parser in (
        migrate,
        add_command("merge-shop", _merge_shop, "source", "warehouse"),
    ):
        for sheet in SHEETS:
            help_text = f"the name or pattern of the CSV files of {sheet.name}; by default their header tells them"
            import_parser.add_argument(
                f"--{sheet.name}", metavar="FILES", help=help_text
            )

    merge = add_command("catch-up", _merge_incremental_feeds, "feeds", "warehouse")
    merge.add_argument(
        "--relink",
        action="store_true",
        help="also give earlier orders their newly arrived clients",
    )
    add_command("check-keys", _check_foreign_keys, "warehouse")
    add_command("export-orders", _export_orders, "warehouse", "folder")
    add_command("publish", _publish_to_database, "warehouse")
    add_command("publish-tables", _publish_tables, "warehouse", "namespace", "location")
    reconcile = add_command("reconcile", _reconcile, "warehouse", "differences")
    reconcile.add_argument(
        "--staged", help="the folder of staging tables, unless the warehouse holds them"
    )

    run = add_command("run", _run_job)
    run.add_argument("job", choices=get_all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of a preview",
    )
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in get_all_jobs().items():
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(
        SparkSession.builder.appName(f"tablewright {options.command}").getOrCreate(),
        options,
    )
