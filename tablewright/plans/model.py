"""The shop's data model: four flat source sheets, their validation rules and the ten target tables."""

from __future__ import annotations

from dataclasses import replace

from tablewright.functions.convert import MONEY
from tablewright.operators.lookups import Lookup
from tablewright.operators.validation import Conversion, RecordRules
from tablewright.sources.sheets import Sheet
from tablewright.sources.warehouse import Table

# Source sheets, with column names mapped to their Russian CSV headers.
POINT_SHEET = Sheet(
    "points",
    {
        "postal_code": "Почтовый индекс",
        "city": "Город",
        "street": "Улица",
        "house": "Дом",
    },
    positional=True,
)
USER_SHEET = Sheet(
    "users",
    {
        "role_name": "Роль сотрудника",
        "full_name": "ФИО",
        "login": "Логин",
        "password": "Пароль",
    },
    natural_key="login",
    feed="user_feed",
    secret=("password",),
)
PRODUCT_SHEET = Sheet(
    "products",
    {
        "article": "Артикул",
        "title": "Наименование товара",
        "unit": "Единица измерения",
        "price": "Цена",
        "supplier": "Поставщик",
        "manufacturer": "Производитель",
        "category": "Категория товара",
        "discount": "Действующая скидка",
        "stock": "Кол-во на складе",
        "description": "Описание товара",
        "photo": "Фото",
    },
    natural_key="article",
    feed="product_feed",
)
ORDER_SHEET = Sheet(
    "orders",
    {
        "order_no": "Номер заказа",
        "items": "Артикул заказа",
        "order_date": "Дата заказа",
        "delivery_date": "Дата доставки",
        "pickup_point": "Адрес пункта выдачи",
        "client_name": "ФИО авторизированного клиента",
        "receive_code": "Код для получения",
        "status": "Статус заказа",
    },
    natural_key="order_no",
    feed="order_feed",
)
SHEETS = (POINT_SHEET, USER_SHEET, PRODUCT_SHEET, ORDER_SHEET)

# Predefined roles by id: administrator, manager and authorized client.
ROLE_NAMES = {1: "Администратор", 2: "Менеджер", 3: "Авторизированный клиент"}
CLIENT_ROLE = 3

# Sort columns for deduplicating feed records; the last record per key is kept.
FEED_VERSION = ("exported_at", "feed_id")

PRODUCT_RULES = RecordRules(
    required=("category", "manufacturer", "supplier"),
    conversions=(
        Conversion("price", "price", "decimal"),
        Conversion("discount", "current_discount", "int"),
        Conversion("stock", "quantity_in_stock", "int"),
    ),
    trimmed=("article", "title", "unit", "description", "photo"),
)
ORDER_RULES = RecordRules(
    required=("status", "order_no"),
    conversions=(
        Conversion("order_no", "order_id", "bigint"),
        Conversion("order_date", "order_date", "date"),
        Conversion("delivery_date", "delivery_date", "date"),
        Conversion("pickup_point", "pickup_point_id", "bigint"),
        Conversion("receive_code", "receive_code", "int"),
    ),
)

STATUS = Lookup("order_statuses", "status", "status")
CATEGORY = Lookup("categories", "category", "category")
MANUFACTURER = Lookup("manufacturers", "manufacturer", "manufacturer")
SUPPLIER = Lookup("suppliers", "supplier", "supplier")
PRODUCT_LOOKUPS = (CATEGORY, MANUFACTURER, SUPPLIER)
LOOKUP_SHEETS = {STATUS: ORDER_SHEET} | dict.fromkeys(PRODUCT_LOOKUPS, PRODUCT_SHEET)


def lookup_table(lookup: Lookup) -> Table:
    return Table(lookup.table, {lookup.id: "bigint", lookup.name: "string"})


# The ten tables in load order, each mapped to its key column.
TABLE_KEYS = {
    "roles": "role_id",
    "order_statuses": "status_id",
    "categories": "category_id",
    "manufacturers": "manufacturer_id",
    "suppliers": "supplier_id",
    "pickup_points": "pickup_point_id",
    "users": "user_id",
    "products": "article",
    "sales_orders": "order_id",
    "order_lines": "order_id",
}
TABLES = tuple(TABLE_KEYS)

# Parent tables of each table. A foreign key column has the same name as the parent's key.
PARENTS = {
    "users": ("roles",),
    "products": ("categories", "manufacturers", "suppliers"),
    "sales_orders": ("order_statuses", "users", "pickup_points"),
    "order_lines": ("sales_orders", "products"),
}

# Lineage columns: src_row traces a stored row to the main export, and feed_id to a later one.
ROLES = Table("roles", {"role_id": "bigint", "role_name": "string"})
PICKUP_POINTS = Table(
    "pickup_points",
    {"pickup_point_id": "bigint"} | dict.fromkeys(POINT_SHEET.columns, "string"),
)
USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "role_id": "bigint",
        "full_name": "string",
        "login": "string",
        "password": "string",
        "src_row": "bigint",
        "feed_id": "bigint",
    },
    optional=("src_row", "feed_id"),
)
PRODUCTS = Table(
    "products",
    {
        "src_row": "bigint",
        "article": "string",
        "title": "string",
        "unit": "string",
        "price": MONEY,
        "category_id": "bigint",
        "manufacturer_id": "bigint",
        "supplier_id": "bigint",
        "current_discount": "int",
        "quantity_in_stock": "int",
        "description": "string",
        "photo": "string",
    },
)
SALES_ORDERS = Table(
    "sales_orders",
    {
        "src_row": "bigint",
        "order_id": "bigint",
        "order_date": "date",
        "delivery_date": "date",
        "pickup_point_id": "bigint",
        "user_id": "bigint",
        "receive_code": "int",
        "status_id": "bigint",
    },
)
ORDER_LINES = Table(
    "order_lines",
    {
        "src_row": "bigint",
        "pair_no": "int",
        "order_id": "bigint",
        "article": "string",
        "quantity": "int",
        "feed_id": "bigint",
    },
    optional=("src_row", "feed_id"),
)

# Products and orders deduplicated by key, so that later exports can be upserted.
# An updated row keeps the src_row of the record it replaced; an inserted row has none.
_MERGE_COLUMNS = {"copies": "bigint", "feed_id": "bigint", "exported_at": "timestamp"}
UNIQUE_PRODUCTS = Table(
    PRODUCTS.name,
    {"article_key": "string", **PRODUCTS.columns, **_MERGE_COLUMNS},
    optional=tuple(_MERGE_COLUMNS),
    key="article_key",
)
UNIQUE_ORDERS = Table(
    SALES_ORDERS.name,
    {
        **SALES_ORDERS.columns,
        "client_matches": "bigint",
        "unmatched_client": "string",
        **_MERGE_COLUMNS,
    },
    optional=tuple(_MERGE_COLUMNS),
    key="order_id",
)
LINES_BY_ORDER = replace(ORDER_LINES, key="order_id")

# User-facing columns of the ten tables, excluding internal metadata columns.
_PUBLIC_TABLES = (
    ROLES,
    *map(lookup_table, LOOKUP_SHEETS),
    PICKUP_POINTS,
    USERS,
    PRODUCTS,
    SALES_ORDERS,
    ORDER_LINES,
)
PUBLIC_COLUMNS = {
    table.name: [
        column
        for column in table.columns
        if column not in ("src_row", "pair_no", "feed_id")
    ]
    for table in _PUBLIC_TABLES
}

REJECTED_LINES = Table(
    "rejected_order_lines",
    {
        "src_row": "bigint",
        "pair_no": "int",
        "article": "string",
        "quantity_text": "string",
        "reason": "string",
    },
)
