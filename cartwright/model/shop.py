"""Definitions of the five core shop tables."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.errors import JobError
from cartwright.functions.json_values import is_object_text, get_variant_field, unquoted
from cartwright.functions.money import AMOUNT_TYPE, PRICE_TYPE, line_amount
from cartwright.functions.times import is_time_of_day
from cartwright.model.rules import (
    REQUIRED,
    TIME_TEXT,
    YEAR,
    max_bytes,
    max_characters,
    one_of,
    set_of,
    unsigned,
)
from cartwright.model.table import (
    NOW,
    DerivedColumn,
    Field,
    ForeignKey,
    ColumnResolver,
    Rule,
    Table,
)

# Allowed values for the enum and set columns, in declaration order.
CATEGORIES = ("electronics", "home", "books", "food", "digital")
TAGS = ("fragile", "discount", "new", "digital", "heavy")
ORDER_STATUSES = ("new", "paid", "packed", "shipped", "completed", "cancelled")
PAYMENT_STATUSES = ("waiting", "paid", "refunded")

# The event types that confirm an order's payment.
ACCEPTED_EVENT_TYPES = ("paid", "access_granted")

# The product attributes that full-text search covers, in concatenation order.
SEARCHED_ATTRIBUTES = (
    "color",
    "material",
    "features",
    "warranty_months",
    "duration_hours",
    "access_days",
)

MAX_COLOR_LENGTH = 32
QUANTITY_BITS = 16
POINTS_BITS = 32


def _extract_color(attributes: Column) -> Column:
    return unquoted(get_variant_field(F.try_parse_json(attributes), "color"))


def _build_search_properties(product: ColumnResolver) -> Column:
    attributes = F.try_parse_json(product("attributes"))
    return F.concat_ws(
        " ",
        *(
            unquoted(get_variant_field(attributes, name))
            for name in SEARCHED_ATTRIBUTES
        ),
    )


def line_total(line: ColumnResolver) -> Column:
    """Return the discounted amount of an order line."""
    return line_amount(line("quantity"), line("unit_price"), line("discount_percent"))


def _is_valid_time_window(order: ColumnResolver) -> Column:
    start = order("delivery_time_from")
    end = order("delivery_time_to")
    return F.when(is_time_of_day(start) & is_time_of_day(end), end > start)


_ID_FIELD = Field("id", "bigint", (REQUIRED,))
_COLOR_LENGTH_RULE = Rule(
    "color_length", lambda text: F.length(_extract_color(text)) <= MAX_COLOR_LENGTH
)

CUSTOMERS = Table(
    "shop_customers",
    (
        _ID_FIELD,
        Field("public_code", "string", (REQUIRED, max_characters(12))),
        Field("email", "string", (REQUIRED, max_characters(320))),
        Field("phone", "string", (max_characters(11),)),
        Field("full_name", "string", (REQUIRED, max_characters(160))),
        Field("birth_date", "date"),
        Field("loyalty_points", "bigint", (REQUIRED, unsigned(POINTS_BITS)), default=0),
        Field("rating", "smallint", (REQUIRED, unsigned(8)), default=0),
        Field("is_active", "boolean", (REQUIRED,), default=True),
        Field("registered_at", "timestamp", (REQUIRED,), default=NOW),
        Field("preferences", "string", (REQUIRED,)),
    ),
    key=("id",),
    checks={
        "rating_max": lambda row: row("rating") <= 5,
        "preferences_object": lambda row: is_object_text(row("preferences")),
    },
    unique_keys=(("public_code",), ("email",)),
    exported=True,
)

PRODUCTS = Table(
    "shop_products",
    (
        _ID_FIELD,
        Field("sku", "string", (REQUIRED, max_characters(32))),
        Field("title", "string", (REQUIRED, max_characters(160))),
        Field("description", "string", (max_bytes(65_535),)),
        Field("category", "string", (REQUIRED, one_of(CATEGORIES))),
        Field("tags", "string", (REQUIRED, set_of(TAGS)), default=""),
        Field("price", PRICE_TYPE, (REQUIRED,)),
        Field("weight_grams", "int", (unsigned(24),)),
        Field("stock_quantity", "bigint", (REQUIRED, unsigned(32)), default=0),
        Field("is_digital", "boolean", (REQUIRED,), default=False),
        Field("manufactured_year", "smallint", (YEAR,)),
        Field("attributes", "string", (REQUIRED, _COLOR_LENGTH_RULE)),
        Field("created_at", "timestamp_ntz", (REQUIRED,), default=NOW),
    ),
    key=("id",),
    checks={
        "price_min": lambda row: row("price") >= 0,
        "stock_min": lambda row: row("stock_quantity") >= 0,
        "attributes_object": lambda row: is_object_text(row("attributes")),
    },
    unique_keys=(("sku",),),
    optional_unique=("price",),
    derived=(
        DerivedColumn("color", "string", lambda row: _extract_color(row("attributes"))),
        DerivedColumn("search_properties", "string", _build_search_properties),
    ),
    exported=True,
)

ORDERS = Table(
    "shop_orders",
    (
        _ID_FIELD,
        Field("order_number", "string", (REQUIRED, max_characters(14))),
        Field("customer_id", "bigint", (REQUIRED,)),
        Field("status", "string", (REQUIRED, one_of(ORDER_STATUSES)), default="new"),
        Field(
            "payment_status",
            "string",
            (REQUIRED, one_of(PAYMENT_STATUSES)),
            default="waiting",
        ),
        Field("total_amount", AMOUNT_TYPE, (REQUIRED,), default=0),
        Field("delivery_date", "date"),
        Field("delivery_time_from", "string", (TIME_TEXT,)),
        Field("delivery_time_to", "string", (TIME_TEXT,)),
        Field("created_at", "timestamp_ntz", (REQUIRED,), default=NOW),
        Field("paid_at", "timestamp"),
        Field("delivery_details", "string", (REQUIRED,)),
        Field("customer_comment", "string", (max_characters(500),)),
    ),
    key=("id",),
    checks={
        "total_min": lambda row: row("total_amount") >= 0,
        "delivery_window": _is_valid_time_window,
        "delivery_details_object": lambda row: is_object_text(row("delivery_details")),
    },
    unique_keys=(("order_number",),),
    foreign_keys=(ForeignKey("customer_id", CUSTOMERS),),
    exported=True,
)

ORDER_ITEMS = Table(
    "shop_order_items",
    (
        _ID_FIELD,
        Field("order_id", "bigint", (REQUIRED,)),
        Field("product_id", "bigint", (REQUIRED,)),
        Field("quantity", "int", (REQUIRED, unsigned(QUANTITY_BITS))),
        Field("unit_price", PRICE_TYPE, (REQUIRED,)),
        Field("discount_percent", "decimal(5,2)", (REQUIRED,), default=0),
    ),
    key=("id",),
    checks={
        "quantity_min": lambda row: row("quantity") > 0,
        "unit_price_min": lambda row: row("unit_price") >= 0,
        "discount_range": lambda row: row("discount_percent").between(0, 100),
        "line_total_range": lambda row: line_total(row).isNotNull(),
    },
    unique_keys=(("order_id", "product_id"),),
    foreign_keys=(
        ForeignKey("order_id", ORDERS, cascades=True),
        ForeignKey("product_id", PRODUCTS),
    ),
    derived=(DerivedColumn("line_total", AMOUNT_TYPE, line_total),),
    exported=True,
)

ORDER_EVENTS = Table(
    "shop_order_events",
    (
        _ID_FIELD,
        Field("order_id", "bigint", (REQUIRED,)),
        Field("event_type", "string", (REQUIRED, max_characters(40))),
        Field("source_ip", "binary", (max_bytes(16),)),
        Field("payload", "string", (REQUIRED,)),
        Field("created_at", "timestamp", (REQUIRED,), default=NOW),
    ),
    key=("id",),
    checks={"payload_object": lambda row: is_object_text(row("payload"))},
    foreign_keys=(ForeignKey("order_id", ORDERS, cascades=True),),
    exported=True,
)

TABLES_BY_DEPENDENCY_LEVEL = (
    (CUSTOMERS, PRODUCTS),
    (ORDERS,),
    (ORDER_ITEMS, ORDER_EVENTS),
)
"""Tables in topological order: every parent table is in an earlier level than its children."""

SHOP_TABLES = tuple(table for level in TABLES_BY_DEPENDENCY_LEVEL for table in level)

STORED_JSON_COLUMNS = (
    (CUSTOMERS, "preferences"),
    (PRODUCTS, "attributes"),
    (ORDERS, "delivery_details"),
    (ORDER_EVENTS, "payload"),
)


def get_shop_table(name: str) -> Table:
    """Look up a shop table by name."""
    tables = {table.name: table for table in SHOP_TABLES}
    if name not in tables:
        raise JobError(f"{name} is none of the shop's tables: {', '.join(tables)}")
    return tables[name]


def get_child_tables(
    parent: Table, tables: Iterable[Table] = SHOP_TABLES
) -> list[tuple[Table, ForeignKey]]:
    """Return a (table, foreign key) pair for each foreign key that references ``parent``."""
    return [
        (table, foreign_key)
        for table in tables
        for foreign_key in table.foreign_keys
        if foreign_key.parent is parent
    ]
