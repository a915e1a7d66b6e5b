"""Build small test datasets with defaults, so that tests specify only the relevant values.

All names, addresses and contact details in the tests are synthetic.
"""

import json
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartwright.model import raw
from cartwright.model.shop import (
    CUSTOMERS,
    ORDER_EVENTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from cartwright.model.table import Table

NOON = datetime(2026, 5, 3, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (5, 10, 12)
    },
}


def arrow_schema(table: Table) -> pa.Schema:
    """Return the Arrow schema of the table's Parquet export."""

    def to_arrow_type(data_type):
        return _ARROW_TYPES.get(data_type) or pa.list_(
            pa.struct(arrow_schema(raw.INTAKE_LINE))
        )

    return pa.schema(
        (column.name, to_arrow_type(column.data_type)) for column in table.fields
    )


def read_export(data_dir, table: Table) -> list[dict]:
    """Read a table's Parquet export as a list of dicts, without using Spark."""
    return pq.read_table(Path(data_dir, table.export_name)).to_pylist()


def basket(*items) -> str:
    """Serialize (product ID, quantity) pairs as an order request's items JSON."""
    return json.dumps(
        [
            {"product_id": product_id, "quantity": quantity}
            for product_id, quantity in items
        ]
    )


def intake_line(
    product_id=1, quantity=1, unit_price="10", discount_percent="0"
) -> dict:
    """Build one line item for an intake order."""
    return {
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": unit_price and Decimal(unit_price),
        "discount_percent": discount_percent and Decimal(discount_percent),
    }


class ShopBuilder:
    """Collects test rows with valid, overridable defaults and writes them as Parquet exports."""

    def __init__(self, data_dir: Path):
        self.folder = data_dir
        self._rows = defaultdict(list)

    def customer(self, key, **overrides):
        defaults = {
            "id": key,
            "loyalty_points": 0,
            "is_active": True,
            "registered_at": NOON,
        }
        self._add(CUSTOMERS, _customer_defaults(f"c{key}") | defaults | overrides)

    def customer_intake(self, row_id, **overrides):
        self._add(
            raw.CUSTOMER_INTAKE,
            _customer_defaults(f"n{row_id}") | {"row_id": row_id} | overrides,
        )

    def product(self, key, **overrides):
        self._add(
            PRODUCTS, _article(f"p{key}") | {"id": key, "created_at": NOON} | overrides
        )

    def product_intake(self, row_id, **overrides):
        self._add(
            raw.PRODUCT_INTAKE, _article(f"n{row_id}") | {"row_id": row_id} | overrides
        )

    def order(self, key, customer_id=1, **overrides):
        defaults = {"id": key, "total_amount": 0, "created_at": NOON}
        self._add(
            ORDERS, _order_defaults(f"O-{key}", customer_id) | defaults | overrides
        )

    def order_intake(self, row_id, customer_id=1, **overrides):
        defaults = {"row_id": row_id, "order_lines": [intake_line()]}
        self._add(
            raw.ORDER_INTAKE,
            _order_defaults(f"N-{row_id}", customer_id) | defaults | overrides,
        )

    def line(
        self, order_id, product_id, quantity=1, unit_price="10", discount_percent="0"
    ):
        keys = {"id": len(self._rows[ORDER_ITEMS]) + 1, "order_id": order_id}
        values = intake_line(product_id, quantity, unit_price, discount_percent)
        self._add(ORDER_ITEMS, keys | values)

    def event(self, order_id, event_type="paid", **overrides):
        event_id = len(self._rows[ORDER_EVENTS]) + 1
        self._add(
            ORDER_EVENTS,
            _event_defaults(order_id, event_type) | {"id": event_id} | overrides,
        )

    def message(self, message_id, order_id=1, event_type="paid", **overrides):
        defaults = {"message_id": message_id, "received_at": NOON}
        self._add(
            raw.EVENT_FEED, _event_defaults(order_id, event_type) | defaults | overrides
        )

    def request(self, request_id, items_json, customer_id=1, **overrides):
        request = {
            "request_id": request_id,
            "customer_id": customer_id,
            "items_json": items_json,
            "delivery_details": "{}",
            "requested_at": NOON,
        }
        self._add(raw.ORDER_REQUESTS, request | overrides)

    def csv_file(self, file_path, *lines):
        for line_no, line in enumerate(lines, start=1):
            row = {"file_path": file_path, "line_no": line_no, "raw_line": line}
            self._add(raw.USER_CSV_LINES, row)

    def search(self, search_id, query_text):
        self._add(
            raw.SAVED_SEARCHES, {"search_id": search_id, "query_text": query_text}
        )

    def write(self, row_group_size: int | None = None) -> str:
        """Write all tables to Parquet, including empty ones, and return the data directory."""
        self.folder.mkdir(parents=True, exist_ok=True)
        for table in SHOP_TABLES + raw.RAW_TABLES:
            arrow_table = pa.Table.from_pylist(self._rows[table], arrow_schema(table))
            pq.write_table(arrow_table, self.folder / table.export_name, row_group_size)
        return str(self.folder)

    def _add(self, table, row):
        for name, value in row.items():
            if table[name].data_type.startswith("decimal") and value is not None:
                row[name] = Decimal(value)
        self._rows[table].append(row)


def _customer_defaults(public_code):
    return {
        "public_code": public_code,
        "email": f"{public_code}@shop.test",
        "full_name": f"Buyer {public_code}",
        "rating": 5,
        "preferences": "{}",
    }


def _article(sku):
    return {
        "sku": sku,
        "title": f"Item {sku}",
        "category": "electronics",
        "tags": "",
        "price": "10",
        "stock_quantity": 100,
        "is_digital": False,
        "attributes": "{}",
    }


def _order_defaults(order_number, customer_id):
    return {
        "order_number": order_number,
        "customer_id": customer_id,
        "status": "paid",
        "payment_status": "paid",
        "paid_at": NOON,
        "delivery_details": "{}",
    }


def _event_defaults(order_id, event_type):
    return {
        "order_id": order_id,
        "event_type": event_type,
        "payload": "{}",
        "created_at": NOON,
    }
