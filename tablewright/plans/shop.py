"""A common interface for checks and reports to read shop data, before or after migration."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.convert import to_bigint
from tablewright.operators.frames import union_all
from tablewright.operators.joins import (
    is_broadcastable,
    lookup_join,
    join_lookups,
    with_size_estimate,
    repartitioned_join,
)
from tablewright.operators.key_filter import KeyBloomFilter
from tablewright.operators.lookups import Lookup, resolve
from tablewright.operators.versions import get_last_per_key
from tablewright.plans import loads
from tablewright.plans.model import (
    LINES_BY_ORDER,
    LOOKUP_SHEETS,
    ORDER_RULES,
    ORDER_SHEET,
    POINT_SHEET,
    PRODUCT_RULES,
    PRODUCT_SHEET,
    USER_SHEET,
)
from tablewright.runtime import materialize
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse

_LINE_COLUMNS = ("order_id", "pair_no", "article", "article_key", "quantity")


def _get_required_lookups(columns: Sequence[str]) -> list[Lookup]:
    return [lookup for lookup in LOOKUP_SHEETS if lookup.name in columns]


class Shop(ABC):
    """Read interface that joins only the tables needed for the requested columns.

    A lookup's name column, such as ``category_name``, can be requested like a column of the table itself.
    """

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Return ``pickup_points``, ``users``, ``products``, ``sales_orders`` or ``order_lines``, as loaded."""

    @abstractmethod
    def with_names(
        self, df: DataFrame, lookups: Sequence[Lookup], row_id: str
    ) -> DataFrame:
        """Add each lookup's name column to a DataFrame returned by ``read``."""

    @abstractmethod
    def orders(self, *columns: str) -> DataFrame:
        """Return the requested order columns, with one row per ``order_id``."""

    @abstractmethod
    def catalogue(self, *columns: str) -> DataFrame:
        """Return the requested product columns, with one row per ``article_key``."""

    @abstractmethod
    def lines(
        self, order_columns: Sequence[str] = (), product_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the lines of ``orders``, enriched with the requested order and product columns."""

    def settled(self, *order_columns: str) -> Shop:
        """Return a view optimized for repeated reads of the lines and the given order columns."""
        return self

    def doubtful(self) -> Shop:
        """Return a view with a superset of the orders and lines that reference a missing pickup point or order."""
        return self

    def order_ids(self) -> DataFrame:
        """Return the distinct ``order_id`` values of the loaded orders."""
        return self.read("sales_orders").select("order_id").distinct()

    def _with_products(
        self, lines: DataFrame, columns: Sequence[str], skew_source: DataFrame
    ) -> DataFrame:
        catalogue = (
            with_size_estimate(self.catalogue(*columns))
            if _get_required_lookups(columns)
            else self.catalogue(*columns)
        )
        joined = lookup_join(
            lines,
            catalogue,
            "article_key",
            spread_by=["order_id", "pair_no"],
            keys_like=skew_source,
        )
        return joined.select(*lines.columns, *columns)


class StagedShop(Shop):
    """A dry-run view of the rows a migration would load, derived from staging without writing any tables.

    No ids are generated for lookups, and a user's ``src_row`` is used as its ``user_id``.
    """

    def __init__(self, staging: Staging, deduplicated_orders: DataFrame | None = None):
        self._staging = staging
        self._standing_orders = deduplicated_orders

    def read(self, name: str) -> DataFrame:
        read_sheet = self._staging.rows
        match name:
            case "pickup_points":
                return loads.pickup_points(read_sheet(POINT_SHEET))
            case "users":
                return loads.clean_user_records(read_sheet(USER_SHEET)).withColumn(
                    "user_id", F.col("src_row")
                )
            case "products":
                return PRODUCT_RULES.accepted(read_sheet(PRODUCT_SHEET))
            case "sales_orders":
                staged = read_sheet(ORDER_SHEET)
                return loads.join_all_matching_clients(
                    ORDER_RULES.accepted(staged), self.read("users"), staged
                )
            case "order_lines":
                orders = loads.with_order_id(read_sheet(ORDER_SHEET)).select(
                    "src_row", "order_id", "items"
                )
                return loads.order_lines(
                    orders, loads.get_known_articles(self.read("products"))
                )
        raise KeyError(f"a dry run has no table {name}")

    def with_names(
        self, df: DataFrame, lookups: Sequence[Lookup], row_id: str
    ) -> DataFrame:
        lookup_dfs = {
            lookup: with_size_estimate(
                lookup.names(self._staging.rows(LOOKUP_SHEETS[lookup]))
            )
            for lookup in lookups
        }
        return resolve(df, lookup_dfs, spread_by=[row_id])

    def orders(self, *columns: str) -> DataFrame:
        orders = self.with_names(
            self._last_orders(columns), _get_required_lookups(columns), "order_id"
        )
        if "user_id" in columns:
            orders = loads.join_first_matching_client(
                orders, self.read("users"), self._order_records()
            )
        return orders.select("order_id", *columns)

    def catalogue(self, *columns: str) -> DataFrame:
        products = _get_last_records(
            loads.get_keyed_products(self._staging.rows(PRODUCT_SHEET)),
            "article_key",
            columns,
        )
        return self.with_names(
            products, _get_required_lookups(columns), "article_key"
        ).select("article_key", *columns)

    def lines(
        self, order_columns: Sequence[str] = (), product_columns: Sequence[str] = ()
    ) -> DataFrame:
        # Explode items after deduplicating orders to avoid joining lines back to orders.
        items = loads.explode_order_items(self.orders("items", *order_columns)).filter(
            F.isnotnull("quantity")
        )
        article_keys = loads.extract_article_keys(self._order_records())
        return self._with_products(
            items.select(*_LINE_COLUMNS, *order_columns), product_columns, article_keys
        )

    def settled(self, *order_columns: str) -> Shop:
        return StagedShop(
            self._staging, materialize(self._last_orders(["items", *order_columns]))
        )

    def doubtful(self) -> Shop:
        has_unknown_point = ~to_bigint("pickup_point").between(
            1, self._staging.rows(POINT_SHEET).count()
        )
        records = ORDER_RULES.judged(self._staging.rows(ORDER_SHEET)).filter(
            F.isnotnull("reason") | has_unknown_point
        )
        return StagedShop(self._staging.with_rows(ORDER_SHEET, materialize(records)))

    def order_ids(self) -> DataFrame:
        return (
            ORDER_RULES.accepted(self._staging.rows(ORDER_SHEET))
            .select("order_id")
            .distinct()
        )

    def _order_records(self) -> DataFrame:
        """Return the cheapest DataFrame to scan for skewed client names and articles."""
        return self._standing_orders or self._staging.rows(ORDER_SHEET)

    def _last_orders(self, columns: Sequence[str]) -> DataFrame:
        accepted = ORDER_RULES.accepted(self._staging.rows(ORDER_SHEET))
        return self._standing_orders or _get_last_records(accepted, "order_id", columns)


def _get_last_records(
    records: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the last record per key, selecting only the staged columns needed to derive ``columns``."""
    source_columns = {lookup.name: lookup.column for lookup in LOOKUP_SHEETS} | {
        "user_id": "client_name"
    }
    projected = records.select(
        key, "src_row", *(source_columns.get(column, column) for column in columns)
    )
    return get_last_per_key(projected, key, ["src_row"])


class StoredShop(Shop):
    """A view backed by warehouse tables. ``orders``, ``catalogue`` and ``lines`` require unique keys."""

    def __init__(
        self, warehouse: Warehouse, order_filter: KeyBloomFilter | None = None
    ):
        self._warehouse = warehouse
        self._wanted_orders = order_filter
        self._wanted_rows: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        df = self._warehouse.read(name)
        if self._wanted_orders and "order_id" in df.columns:
            if name not in self._wanted_rows:
                self._wanted_rows[name] = materialize(
                    self._wanted_orders.candidates(df)
                )
            return self._wanted_rows[name]
        return df

    def narrowed_to(self, orders: DataFrame) -> StoredShop:
        """Return a view with orders and lines pruned by a Bloom filter on the ``order_id`` values in ``orders``.

        False positives may remain. Each of the two tables is scanned once, on first access.
        """
        return StoredShop(self._warehouse, KeyBloomFilter(orders, "order_id"))

    def with_names(
        self, df: DataFrame, lookups: Sequence[Lookup], row_id: str
    ) -> DataFrame:
        return join_lookups(
            df,
            {lookup.id: self.read(lookup.table) for lookup in lookups},
            spread_by=[row_id],
        )

    def orders(self, *columns: str) -> DataFrame:
        return self._unique("sales_orders", "order_id", columns)

    def catalogue(self, *columns: str) -> DataFrame:
        return self._unique("products", "article_key", columns)

    def lines(
        self, order_columns: Sequence[str] = (), product_columns: Sequence[str] = ()
    ) -> DataFrame:
        # Lines of superseded records remain in the table, so the join key includes the source record id.
        record_id_column = {"_record": _record_id()}
        stored_lines = self.read("order_lines").withColumns(
            record_id_column | {"article_key": F.lower("article")}
        )
        orders = self.orders("feed_id", "src_row", *order_columns).withColumns(
            record_id_column
        )
        lines = repartitioned_join(
            stored_lines, orders, ["order_id", "_record"]
        ).select(*_LINE_COLUMNS, *order_columns)
        return self._with_products(lines, product_columns, stored_lines)

    def _unique(self, name: str, key: str, columns: Sequence[str]) -> DataFrame:
        require_unique_keys(self._warehouse, name)
        return self.with_names(
            self.read(name), _get_required_lookups(columns), key
        ).select(key, *columns)


def get_active_lines(warehouse: Warehouse) -> DataFrame:
    """Return the stored order lines, excluding those of rejected or superseded order records."""
    return union_all(_split_active_lines(warehouse))


def drop_orphaned_lines(warehouse: Warehouse) -> None:
    """Rewrite the stored order lines, keeping only those returned by ``get_active_lines``."""
    rechecked_lines, passthrough_lines = _split_active_lines(warehouse)
    warehouse.replace(LINES_BY_ORDER, rechecked_lines, kept=passthrough_lines)


def _split_active_lines(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return active lines as (rechecked, passed through), using a Bloom filter of rejected and superseded records.

    Lines are rechecked in a second pass with a shuffle join only if the false positives are too many to broadcast.
    """
    lines, orders = (
        warehouse.read(name).withColumn("_record", _record_id())
        for name in ("order_lines", "sales_orders")
    )
    join_keys = ["order_id", "_record"]
    orphan_filter = KeyBloomFilter(
        repartitioned_join(
            lines.select(join_keys).distinct(), orders, join_keys, "left_anti"
        ),
        "_record",
    )
    false_positives = materialize(
        orphan_filter.candidates(orders)
        .select(join_keys)
        .distinct()
        .withColumn("_stands", F.lit(True))
    )
    if is_broadcastable(false_positives):
        passthrough_lines = orphan_filter.others(
            repartitioned_join(lines, false_positives, join_keys, "left"),
            spared=F.col("_stands"),
        )
        return lines.limit(0).drop("_record"), passthrough_lines.drop(
            "_record", "_stands"
        )
    rechecked_lines = repartitioned_join(
        orphan_filter.candidates(lines), false_positives, join_keys, "left_semi"
    )
    return rechecked_lines.drop("_record"), orphan_filter.others(lines).drop("_record")


def _record_id() -> Column:
    return F.coalesce("feed_id", "src_row")


def has_unique_keys(warehouse: Warehouse, name: str) -> bool:
    """Return whether the products or orders were migrated with one row per key."""
    return "copies" in warehouse.read(name).columns


def require_unique_keys(warehouse: Warehouse, *names: str) -> None:
    for name in names:
        if not has_unique_keys(warehouse, name):
            raise ValueError(
                f"{name} may repeat its key; migrate with unique_keys=True first"
            )
