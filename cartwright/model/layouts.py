"""Sorted table copies that act as secondary indexes for Parquet.

Each file in a copy covers a narrow range of the sort columns, so filters on the leading columns
skip most files using min/max statistics. Enum columns are also used as partition columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.text import fold
from cartwright.model.shop import ORDER_EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS
from cartwright.model.table import Field, Table


@dataclass(frozen=True, eq=False)
class Layout:
    """A copy of ``source`` sorted by ``columns``.

    ``folded`` adds case- and accent-folded copies of free-text columns. Sorting by these clusters
    all variants of a value together, so a plain equality filter matches them.
    """

    name: str
    source: Table
    columns: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    folded: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> Table:
        """The warehouse table definition of the sorted copy."""
        return Table(
            self.name,
            self.source.fields + tuple(Field(name, "string") for name in self.folded),
            derived=self.source.derived,
            built_from=(self.source,),
            partition_by=self.partition_by,
        )

    def with_folded_keys(self, df: DataFrame) -> DataFrame:
        """Add the folded key columns to the source rows."""
        keys = (
            fold(F.col(source_column)).alias(name)
            for name, source_column in self.folded.items()
        )
        return df.select("*", *keys)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add folded keys and sort, breaking ties by id so a skewed value can span many files."""
        return self.with_folded_keys(df).orderBy(*self.columns, "id")


PRODUCTS_BY_CATEGORY = Layout(
    "products_category_price",
    PRODUCTS,
    ("category", "price"),
    partition_by=("category",),
)
ORDERS_BY_STATUS = Layout(
    "orders_status_created", ORDERS, ("status", "created_at"), partition_by=("status",)
)
ORDERS_BY_PAYMENT = Layout(
    "orders_payment_paid",
    ORDERS,
    ("payment_status", "paid_at", "customer_id"),
    partition_by=("payment_status",),
)
EVENTS_BY_TYPE = Layout(
    "events_type_order",
    ORDER_EVENTS,
    ("event_type_key", "order_id"),
    folded={"event_type_key": "event_type"},
)
FILTER_LAYOUTS = (
    PRODUCTS_BY_CATEGORY,
    ORDERS_BY_STATUS,
    ORDERS_BY_PAYMENT,
    EVENTS_BY_TYPE,
)

PRODUCTS_BY_COLOR = Layout(
    "products_color", PRODUCTS, ("color_key",), folded={"color_key": "color"}
)
REFERENCE_LAYOUTS = (
    Layout("orders_customer_created", ORDERS, ("customer_id", "created_at")),
    Layout("items_order_product", ORDER_ITEMS, ("order_id", "product_id")),
    Layout("items_product", ORDER_ITEMS, ("product_id",)),
    Layout("events_order_created", ORDER_EVENTS, ("order_id", "created_at")),
)
"""One layout per foreign key, with that key as the leading sort column."""

LOOKUP_LAYOUTS = (PRODUCTS_BY_COLOR, *REFERENCE_LAYOUTS)
