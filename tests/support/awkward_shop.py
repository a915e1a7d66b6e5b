"""A small shop dataset of edge cases. All data, including the corrupted text, is synthetic."""

from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import count

from tests.support.shop_builder import NOON, ShopBuilder, basket, intake_line

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
MICROSECOND = timedelta(microseconds=1)
UNKNOWN_ID = 999_999

MALFORMED = ("", " ", "{", '{"a": 1} x', "{}{}", "{},1", "{}]")
NON_OBJECT_JSON = (None, "null", "[]", "7", '"text"', "true", *MALFORMED)
EDGE_CASE_JSON_OBJECTS = (" {} ", '\r\n\t{"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}')

EDGE_CASE_JSON_VALUES = (
    '"mechanical"',
    '"Mechanical"',
    '"books"',
    '"m\\u0065chanical"',
    '"Moscow"',
    '"Moscow "',
    '"Mosc\\u006fw"',
    '"caf\\u00e9 \\"1.0\\" \\\\"',
    '""',
    "null",
    "true",
    "310",
    '"310"',
    "12.50",
    "1e2",
    "[]",
    "{}",
    '["books", "home", "home"]',
    '["Books", 1, "1", null, 2.0]',
    '[["mechanical"], ["books"]]',
    '["mechanical", "mechanical"]',
    '["electronics", {"a": 1}]',
    '{"z": 1, "a": "mechanical"}',
    '{"mechanical": "books"}',
)

IP_ADDRESS_STRINGS = (
    *(
        "1.2.3.4",
        "001.002.003.255",
        "256.1.1.1",
        "1.2.3",
        "1.2.3.4.5",
        "0001.2.3.4",
        "1.2.3.4\n",
    ),
    *(
        "::",
        "::1",
        "1::",
        "2001:DB8::A",
        "1:2:3:4:5:6:7:8",
        "1:2:3:4:5:6:7::",
        "::2:3:4:5:6:7:8",
    ),
    *(
        "1:2:3:4::5:6:7:8",
        "1::2::3",
        ":::",
        ":1::2",
        "1::2:",
        "12345::",
        "fe80::1%eth0",
        "[::1]",
    ),
    *(
        "::ffff:1.2.3.4",
        "1:2:3:4:5:6:1.2.3.4",
        "1:2:3:4:5:6::1.2.3.4",
        "::1.2.3.400",
        "1.2.3.4::",
    ),
)


def build_edge_case_shop(shop: ShopBuilder) -> ShopBuilder:
    """Populate the builder with edge cases.

    The stored tables satisfy their constraints; the raw tables deliberately include invalid rows.
    """
    for populate in (
        _add_customers,
        _add_products,
        _add_orders,
        _add_events,
        _add_intake_rows,
        _add_feed_messages,
        _add_requests,
        _files,
    ):
        populate(shop)
    return shop


def _add_customers(shop):
    shop.customer(1, email="René@EXAMPLE.com", full_name='Quote " \\ \t Ж', phone="1")
    shop.customer(2, email=f"b@sub.exa{COMBINING_ACUTE}mple.com", phone="1", rating=3)
    shop.customer(3, email="c@example.com ", phone="", is_active=False)
    shop.customer(4, email="d@exampleXcom", phone="", rating=2)
    shop.customer(5, is_active=False, phone="abcd")
    preferences_with_limit = '{"limits": {"max_order_amount": 99.99}}'
    shop.customer(2**33, loyalty_points=2**32 - 1, preferences=preferences_with_limit)
    for customer_id, value in enumerate(EDGE_CASE_JSON_VALUES, start=10):
        preferences = f'{{"n": 1.5, "favorite_categories": {value}}}'
        shop.customer(customer_id, phone="public", preferences=preferences)


def _add_products(shop):
    shop.product(
        1, title="Semi-mechanical BACKLIGHT", price="1000", weight_grams=2**24 - 1
    )
    shop.product(
        2,
        title=f"Me{COMBINING_ACUTE}chanical",
        category="digital",
        price="10000",
        stock_quantity=5,
    )
    shop.product(3, title="the of", category="home", tags="new,heavy", stock_quantity=1)
    shop.product(
        4,
        description=f"electromechanical {'x' * 84} {'y' * 85} usb_c",
        stock_quantity=0,
    )
    shop.product(5, price="99999999.99", stock_quantity=2**32 - 1, description="")
    shop.product(6, price="2490", stock_quantity=0, title="Йод CAFÉ")
    for product_id, value in enumerate(EDGE_CASE_JSON_VALUES, start=10):
        dimensions = f'{{"width_mm": {value}}}'
        attributes = (
            f'{{"color": {value}, "features": {value}, "dimensions": {dimensions}}}'
        )
        shop.product(product_id, attributes=attributes, category="books")
        shop.product(
            product_id + 40,
            attributes=f'{{"dimensions": {value}, "material": {value}}}',
        )
    for product_id in range(100, 170):
        shop.product(product_id, price="2490.01")


def _add_orders(shop):
    may_start = datetime(2026, 5, 1)
    june_start = datetime(2026, 6, 1)
    delivery_date = date(2026, 5, 5)
    shop.order(
        1, 1, paid_at=may_start, total_amount="150", order_number="ord-9999999998"
    )
    shop.order(
        2,
        paid_at=june_start - MICROSECOND,
        total_amount="199.99",
        order_number="ORD-0000000001",
    )
    shop.order(3, 2, paid_at=june_start, created_at=june_start)
    shop.order(
        4,
        2,
        paid_at=may_start - MICROSECOND,
        created_at=may_start - MICROSECOND,
        status="shipped",
    )
    shop.order(5, 2, paid_at=None, status="new")
    shop.order(6, UNKNOWN_ID, status="new")
    shop.order(7, 3, status="cancelled", payment_status="refunded")
    shop.order(8, 2**33, total_amount="100")
    shop.order(9, 2)
    shop.order(
        200, UNKNOWN_ID, status="new", payment_status="waiting", total_amount="199.99"
    )
    for order_id, value in enumerate(EDGE_CASE_JSON_VALUES, start=10):
        courier = f'{{"company": {value}, "tracking": {value}}}'
        nested_details = f'{{"city": "Moscow", "courier": {courier}, "coordinates": {{"lat": {value}}}}}'
        shop.order(
            order_id, order_id, status="completed", delivery_details=nested_details
        )
        shop.order(
            order_id + 40,
            1,
            delivery_details=f'{{"city": {value}, "courier": {value}}}',
        )
        for product_id in (1, 2, 3, 10, UNKNOWN_ID):
            shop.line(order_id, product_id, unit_price="0" if order_id == 10 else "10")
    delivery_windows = [
        ("09:30:00", "11:00:00"),
        ("00:00:00", "23:59:59"),
        ("10:59:59", "11:00:01"),
        ("08:00:00", None),
    ]
    for order_id, (start, end) in enumerate(delivery_windows, start=100):
        shop.order(
            order_id,
            4,
            delivery_date=delivery_date,
            delivery_time_from=start,
            delivery_time_to=end,
        )
    shop.line(100, 1, quantity=65_535, unit_price="0.01")
    for order_id in (1, 2, 3, 4, 5, 6, 7, 9, UNKNOWN_ID):
        shop.line(order_id, 1, unit_price="0.25", discount_percent="50")
        shop.line(order_id, 2, quantity=3, unit_price="500")
        shop.line(order_id, 4, unit_price="1500")
        shop.line(order_id, UNKNOWN_ID, discount_percent="100")


def _add_events(shop):
    event_type_variants = (
        "PAID",
        "paid ",
        f"pa{COMBINING_ACUTE}id",
        "Access_Granted",
        "paid",
    )
    for order_id, event_type in enumerate(event_type_variants, start=1):
        shop.event(order_id, event_type)
    for order_id in (1, 6, 7, 9, 50, UNKNOWN_ID, *range(10, 30)):
        shop.event(order_id)
    shop.event(1, "JSON_CHECKED")
    shop.event(1, "JSON_CHECKED")
    shop.event(2, "json_checked ", created_at=datetime(1969, 12, 31, 23, 59, 59, 5))
    addresses = (
        "::",
        "::1",
        "1::",
        "1:0:0:2:0:0:3:4",
        "1:0:0:2:0:0:0:4",
        "1:0:2:3:4:5:6:7",
    )
    for address in (
        *addresses,
        "0:0:1::",
        "::ffff:1.2.3.4",
        "::1.2.3.4",
        "10:0:0:100::a0",
        "0.0.0.0",
    ):
        shop.event(UNKNOWN_ID, "", source_ip=ip_address(address).packed)
    source_ip_by_order = {
        3: b"abcd",
        8: b"abcd",
        6: b"abcd",
        7: b"",
        100: b"",
        1: b"12345",
    }
    for order_id, packed_ip in source_ip_by_order.items():
        shop.event(order_id, "Created", source_ip=packed_ip)
    for event_type, transaction_id, amount in (
        ("paid", '"a"', '"150"'),
        ("paid", '"a"', "100.005"),
        ("Paid", '"a"', "7"),
        ("paid", '"A"', "5e1"),
        ("paid", "1", "9"),
        ("refunded", '"a"', "0.014"),
        ("refunded", '"b"', "null"),
    ):
        payload = f'{{"transaction_id": {transaction_id}, "amount": {amount}}}'
        for order_id in (1, 7):
            shop.event(order_id, event_type, payload=payload)
    nested_payload = (
        '{"a":{"b":[[],{ },[{"c":"x, y: {z}"}]]},"\\u00e9":"\\ud83c\\udf81"}'
    )
    shop.event(2, "note", payload=nested_payload)


def _add_intake_rows(shop):
    row_ids = count(1)

    def add_variants(add_row, **values_by_column):
        for column, values in values_by_column.items():
            for value in values:
                add_row(next(row_ids), **{column: value})

    json_documents = NON_OBJECT_JSON + EDGE_CASE_JSON_OBJECTS
    dates = (
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "1500-01-01",
        "2024-1-1",
        "2024-01-01\n",
        "",
    )
    add_variants(
        shop.customer_intake,
        public_code=(None, "", "", "C1", "x" * 12, "x" * 13, "\U0001f381" * 12),
        email=(
            None,
            f"RENE{COMBINING_ACUTE}@example.com",
            "rene@example.com ",
            "x" * 320,
            "x" * 321,
        ),
        phone=("1" * 11, "1" * 12),
        full_name=(None, "x" * 161),
        birth_date=dates,
        rating=(None, -1, 0, 6, 255, 256, 2**31 - 1),
        preferences=json_documents,
    )
    shop.customer_intake(next(row_ids), public_code="c2", email="chain@shop.test")
    shop.customer_intake(next(row_ids), email="CHAIN@shop.test")
    shop.customer_intake(next(row_ids), public_code="retry", rating=9)
    shop.customer_intake(next(row_ids), public_code="retry")

    malformed_prices = ("-0.001", "1.", ".5", "1.005", "1" * 9, "5\n", "1e2")
    add_variants(
        shop.product_intake,
        sku=(None, "P1", "p1", "p1 ", "x" * 33, "twice", "TWICE"),
        title=(None, "x" * 161),
        description=("é" * 32_767 + "x", "é" * 32_768),
        category=(None, "", "HOME", "böoks", "home ", "toys"),
        tags=(None, "heavy,NEW,heavy", "frágile", ",", "new,", "b,a,B,b, new"),
        price=(None, "0", "-0.00", "-1", "99999999.99", *malformed_prices),
        weight_grams=(-1, 2**24 - 1, 2**24, 2**40),
        stock_quantity=(None, -1, 2**32 - 1, 2**32),
        is_digital=(None,),
        manufactured_year=(0, 1900, 1901, 2155, 2156, 2**20),
        attributes=(
            *json_documents,
            *(f'{{"color": "{"x" * length}"}}' for length in (32, 33)),
            '{"color": null}',
        ),
    )
    shop.product_intake(next(row_ids), sku="p4", title="of", price="bad")
    shop.product_intake(next(row_ids), sku="p4", title=None, price="7.5")

    line = intake_line
    add_variants(
        shop.order_intake,
        order_number=(None, "o-3", "x" * 15, "twice", "TWICE"),
        customer_id=(None, UNKNOWN_ID, 3),
        status=(None, "NEW", "new ", "lost"),
        payment_status=(None, "WÁITING"),
        delivery_time_from=("24:00:00", "9:00:00", "23:59:59"),
        delivery_details=json_documents,
        customer_comment=("x" * 500, "x" * 501),
        order_lines=(
            *(
                None,
                [],
                [None],
                [line(), line()],
                [line(None), line(None)],
                [line(UNKNOWN_ID)],
            ),
            *(
                [line(quantity=quantity)]
                for quantity in (None, 0, 65_535, 65_536, -(2**31))
            ),
            *([line(2), line(unit_price=price)] for price in (None, "-0.01", "0")),
            *(
                [line(discount_percent=percent)]
                for percent in (None, "-1", "100", "100.01")
            ),
            [line(1, 1, "0.25", "50"), line(2, 1, "0.25", "50")],
            [line(1, 101, "99999999.99")],
            [line(1, 60, "99999999.99"), line(2, 60, "99999999.99")],
        ),
    )
    shop.order_intake(
        next(row_ids), delivery_time_from="10:00:00", delivery_time_to="10:00:00"
    )
    shop.order_intake(next(row_ids), UNKNOWN_ID, order_number="retry")
    shop.order_intake(next(row_ids), order_number="retry")


def _add_feed_messages(shop):
    message_ids = count(1)
    for address in IP_ADDRESS_STRINGS:
        shop.message(next(message_ids), 2, "created", source_ip=address)
    for payload in NON_OBJECT_JSON + EDGE_CASE_JSON_OBJECTS:
        shop.message(next(message_ids), 3, f"PA{COMBINING_ACUTE}ID", payload=payload)
    for order_id in (None, UNKNOWN_ID):
        shop.message(next(message_ids), order_id)
    for event_type in (None, "x" * 41, "paid "):
        shop.message(next(message_ids), 4, event_type)
    shop.message(next(message_ids), 9, created_at=None)
    shop.message(next(message_ids), 5, created_at=datetime(1969, 12, 31, 23, 30, 0, 1))
    two_days = timedelta(hours=48)
    ten_minutes = timedelta(minutes=10)
    for order_id, shipping_delay in enumerate(
        (-MICROSECOND, timedelta(), two_days, two_days + MICROSECOND), 10
    ):
        shop.message(
            next(message_ids), order_id, "Shipped", created_at=NOON + shipping_delay
        )
        for offset in (timedelta(), ten_minutes, ten_minutes + MICROSECOND):
            shop.message(next(message_ids), order_id, created_at=NOON - offset)
    for _ in range(3):
        shop.message(2**40)
        shop.message(2**40 + 1, payload="[]")


def _add_requests(shop):
    item_payloads = (
        *NON_OBJECT_JSON,
        basket((1, 1)) + " x",
        basket((2, 4), (3, 2)),
        basket((2, 2), (2, 3)),
        basket((2, 1), (1, 1)),
        basket(
            (1, 0), (1, -1), (1, 2.5), (1, "2"), ("1", 2), (None, 1), (0, 1), (1, True)
        ),
        basket((1.0, 2.0)),
        '[{"product_id": 1, "quantity": 1e1}, 5, null, [1], {}]',
        basket((5, 65_535), (5, 1)),
        basket((5, 2**40)),
        basket((5, 101)),
        basket((5, 100)),
        basket((UNKNOWN_ID, 1), (4, 1)),
    )
    request_ids = count(1)
    for items_json in item_payloads:
        shop.request(next(request_ids), items_json)
    for customer_id in (None, 3, UNKNOWN_ID):
        shop.request(next(request_ids), basket((UNKNOWN_ID, 1)), customer_id)
    for details in NON_OBJECT_JSON + EDGE_CASE_JSON_OBJECTS:
        shop.request(next(request_ids), basket((3, 1)), delivery_details=details)
    shop.request(next(request_ids), basket((4, 1)), delivery_details="[]")
    for _ in range(3):
        shop.request(2**40, basket((1, 1)), 2)


def _files(shop):
    email = "rene@example.com"
    matching_lines = (
        "RENE@example.com,Lyon\r",
        f"{email},\\N\r",
        f"{email},",
        " c4@shop.test, x ",
    )
    incomplete_lines = ("", "\r\r", ",", "\\N,Oslo", "lone", "lone\r")
    shop.csv_file(
        "day 1/users.csv",
        "email,city",
        *matching_lines,
        *incomplete_lines,
        '"a,b",c',
        "a\rb,NULL,extra",
    )
    shop.csv_file(
        "day 2/users.late.txt", f"{email},Nice", f"{email},Nice", "d@examplexcom"
    )
    shop.csv_file("a=b/Café+100%25.csv", f"{'x' * 320},{'y' * 160}\r", f"a,{'y' * 161}")
    shop.csv_file("007", "a,b")
    for path in (
        "d/_x.csv",
        "d/.x.csv",
        "_dir/x.csv",
        "x.csv.gz",
        "x.10:30.csv",
        "/../a//[*]:",
    ):
        shop.csv_file(path, "\ufeffmarked,Oslo", "\ufeffmarked,Nice", "")
    shop.csv_file("day 2/refused.csv", "x" * 321)
    queries = (
        None,
        "",
        "the of",
        "ITEM item",
        "café, иод!",
        "mechanical backlight",
        "zzz",
    )
    for search_id, query_text in enumerate(queries):
        shop.search(search_id, query_text)
