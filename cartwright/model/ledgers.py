"""Ledgers of the stock deducted and loyalty points earned per order.

Jobs that update stock or points publish ledger entries together with the update, and skip orders
that already have an entry. An entry of 0 marks an order whose effect has been reversed.
"""

from cartwright.model.shop import ORDERS, PRODUCTS
from cartwright.model.table import ForeignKey, Table, fields

STOCK_LEDGER = Table(
    "stock_ledger",
    fields(
        order_id="bigint", product_id="bigint", quantity="int", by_request="boolean"
    ),
    key=("order_id", "product_id"),
    foreign_keys=(
        ForeignKey("order_id", ORDERS, cascades=True),
        ForeignKey("product_id", PRODUCTS, cascades=True),
    ),
)

POINTS_LEDGER = Table(
    "points_ledger",
    fields(order_id="bigint", points="bigint"),
    key=("order_id",),
    foreign_keys=(ForeignKey("order_id", ORDERS, cascades=True),),
)

LEDGERS = (STOCK_LEDGER, POINTS_LEDGER)
