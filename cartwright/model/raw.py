"""Raw, unvalidated input tables. Columns inherit the validation rules of their target tables."""

from cartwright.functions.text import is_full_match
from cartwright.model.rules import DATE_TEXT, NO_SIGN, PRICE_TEXT
from cartwright.model.shop import CUSTOMERS, ORDER_EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.model.table import Field, Table, fields

_ROW_ID = Field("row_id", "bigint")
_NEGATIVE_DECIMAL_PATTERN = r"-(?=.*[1-9])\d+(\.\d+)?"

CUSTOMER_INTAKE = Table(
    "customer_intake",
    (
        _ROW_ID,
        CUSTOMERS["public_code"],
        CUSTOMERS["email"],
        CUSTOMERS["phone"],
        CUSTOMERS["full_name"],
        CUSTOMERS["birth_date"].arriving_as("string", DATE_TEXT),
        CUSTOMERS["rating"].arriving_as("int"),
        CUSTOMERS["preferences"],
    ),
    key=("row_id",),
    checks=CUSTOMERS.checks,
    exported=True,
)

PRODUCT_INTAKE = Table(
    "product_intake",
    (
        _ROW_ID,
        PRODUCTS["sku"],
        PRODUCTS["title"],
        PRODUCTS["description"],
        PRODUCTS["category"],
        PRODUCTS["tags"],
        PRODUCTS["price"].arriving_as("string", PRICE_TEXT, NO_SIGN),
        PRODUCTS["weight_grams"].arriving_as("bigint"),
        PRODUCTS["stock_quantity"],
        PRODUCTS["is_digital"],
        PRODUCTS["manufactured_year"].arriving_as("int"),
        PRODUCTS["attributes"],
    ),
    key=("row_id",),
    checks={
        **PRODUCTS.checks,
        "price_min": lambda row: ~is_full_match(
            row("price"), _NEGATIVE_DECIMAL_PATTERN
        ),
    },
    exported=True,
)

INTAKE_LINE = Table(
    "order_lines",
    (
        ORDER_ITEMS["product_id"],
        ORDER_ITEMS["quantity"],
        ORDER_ITEMS["unit_price"],
        ORDER_ITEMS["discount_percent"],
    ),
    checks=ORDER_ITEMS.checks_named("quantity_min", "unit_price_min", "discount_range"),
)
"""Element schema of an intake order's ``order_lines`` array."""

ORDER_INTAKE = Table(
    "order_intake",
    (
        _ROW_ID,
        ORDERS["order_number"],
        ORDERS["customer_id"],
        ORDERS["status"],
        ORDERS["payment_status"],
        ORDERS["delivery_date"],
        ORDERS["delivery_time_from"],
        ORDERS["delivery_time_to"],
        ORDERS["paid_at"],
        ORDERS["delivery_details"],
        ORDERS["customer_comment"],
        Field("order_lines", f"array<struct<{INTAKE_LINE.schema}>>"),
    ),
    key=("row_id",),
    checks=ORDERS.checks_named("delivery_window", "delivery_details_object"),
    exported=True,
)

EVENT_FEED = Table(
    "event_feed",
    (
        Field("message_id", "bigint"),
        ORDER_EVENTS["order_id"],
        ORDER_EVENTS["event_type"],
        Field("source_ip", "string"),
        ORDER_EVENTS["payload"],
        ORDER_EVENTS["created_at"],
        Field("received_at", "timestamp"),
    ),
    key=("message_id",),
    checks=ORDER_EVENTS.checks,
    exported=True,
)
"""Messages may be redelivered: rows with the same ``message_id`` are exact duplicates."""

ORDER_REQUESTS = Table(
    "order_requests",
    fields(
        request_id="bigint",
        customer_id="bigint",
        items_json="string",
        delivery_details="string",
        customer_comment="string",
        requested_at="timestamp",
    ),
    key=("request_id",),
    exported=True,
)
"""Requests may be redelivered: rows with the same ``request_id`` are exact duplicates."""

USER_CSV_LINES = Table(
    "user_csv_lines",
    fields(file_path="string", line_no="bigint", raw_line="string"),
    key=("file_path", "line_no"),
    exported=True,
)

SAVED_SEARCHES = Table(
    "saved_searches",
    fields(search_id="bigint", query_text="string"),
    key=("search_id",),
    exported=True,
)

RAW_TABLES = (
    CUSTOMER_INTAKE,
    PRODUCT_INTAKE,
    ORDER_INTAKE,
    EVENT_FEED,
    ORDER_REQUESTS,
    USER_CSV_LINES,
    SAVED_SEARCHES,
)
