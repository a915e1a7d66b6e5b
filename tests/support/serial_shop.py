"""Pure-Python reference model that processes order requests sequentially to verify the jobs."""

import json
from collections import Counter
from dataclasses import dataclass
from decimal import Decimal

from cartwright.model.raw import ORDER_REQUESTS
from cartwright.model.shop import CUSTOMERS, PRODUCTS
from tests.support.shop_builder import read_export


@dataclass
class ProcessedRequest:
    """A request that passed validation, with the stock available when it was processed."""

    request: dict
    basket: Counter
    total: Decimal
    stock_before: dict[int, int]

    @property
    def accepted(self) -> bool:
        return all(
            quantity <= self.stock_before[product_id]
            for product_id, quantity in self.basket.items()
        )


class SequentialShopModel:
    """Expected shop state after processing every order request in a data directory."""

    def __init__(self, data_dir: str):
        products = read_export(data_dir, PRODUCTS)
        customers = read_export(data_dir, CUSTOMERS)
        self.prices = {row["id"]: row["price"] for row in products}
        self.stock = {row["id"]: row["stock_quantity"] for row in products}
        self.points = {row["id"]: row["loyalty_points"] for row in customers}
        self.active = {row["id"] for row in customers if row["is_active"]}
        self.served: list[ProcessedRequest] = []

        requests = {
            row["request_id"]: row for row in read_export(data_dir, ORDER_REQUESTS)
        }
        for request_id in sorted(requests):
            self._serve(requests[request_id])
        self.placed = [processed for processed in self.served if processed.accepted]

    def sales_and_stock(self) -> list[tuple]:
        """Return (product ID, new order count, units sold, remaining stock) for each product."""
        rows = []
        for product_id, remaining in sorted(self.stock.items()):
            quantities = [
                order.basket[product_id]
                for order in self.placed
                if product_id in order.basket
            ]
            rows.append((product_id, len(quantities), sum(quantities), remaining))
        return rows

    def _serve(self, request: dict) -> None:
        basket = _parse_basket(request["items_json"])
        if (
            not basket
            or basket.keys() - self.prices.keys()
            or max(basket.values()) > 65_535
        ):
            return
        total = sum(
            quantity * self.prices[product_id]
            for product_id, quantity in basket.items()
        )
        has_details = isinstance(_try_parse_json(request["delivery_details"]), dict)
        if (
            request["customer_id"] not in self.active
            or not has_details
            or total >= 10**10
        ):
            return

        processed = ProcessedRequest(
            request,
            basket,
            total,
            {product_id: self.stock[product_id] for product_id in basket},
        )
        self.served.append(processed)
        if processed.accepted:
            self.points[request["customer_id"]] += int(total // 100)
            for product_id, quantity in basket.items():
                self.stock[product_id] -= quantity


def _try_parse_json(text: str | None) -> object:
    try:
        return json.loads(text or "", parse_int=Decimal, parse_float=Decimal)
    except ValueError:
        return None


def _parse_basket(items_json: str | None) -> Counter:
    items = _try_parse_json(items_json)
    basket = Counter()
    for item in items if isinstance(items, list) else []:
        if isinstance(item, dict):
            fields = item.get("product_id"), item.get("quantity")
            if all(
                isinstance(value, Decimal) and value == int(value) > 0
                for value in fields
            ):
                basket[int(fields[0])] += int(fields[1])
    return basket
