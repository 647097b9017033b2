"""Synthetic marketplace data with a wide range of quality issues, including deliberately corrupted text."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from waybill.model import exports
from waybill.model.exports import Export

NUM_ORDERS = 400

PADDING = [" ", "\t", "\xa0", "\u2003 ", "\n", "\r\n", "\u3000", "\x85"]
INVALID_TIMESTAMPS = [
    *("", " ", "pending", "N/A", "2017", "2017-3-4", "2018-02-30", "0000-01-01"),
    *("2017-03-04 10:00", "2017-03-04 24:00:00", "2017-03-04 10:00:60"),
    *("2017-03-04 10:00:00Z", "2017-03-04 10:00:00.5", "٢٠١٧-٠٣-٠٤"),
]
EDGE_CASE_NUMBERS = [
    *("", "12,5", "30 cm", "nan", "Infinity", "1d", "0x10", "1e400", "٣"),
    *("0", "-4", "+.5", "7.", "2.5E1", "10.125", "99999999.999", "1e9"),
]
CITIES = [
    "alba",
    "Alba",
    "\xe1lba",
    "a\u0301lba",
    'port "x", north',
    "",
    None,
    "📦" * 50,
    "y" * 51,
]
STATES = ["AA", "AA", "AA", "BB", "BB", "CC", "aa", "", None, "a long state"]
ZIPS = [
    "7301",
    "07301",
    "7301.0",
    "20000",
    "31000.0",
    "44444",
    "55555",
    "",
    ".5",
    "12345678901",
]
CATEGORIES = ["casa", "casa", "jogo", "jogo", "longa", "CASA", "nova", "nan", "", None]
COMMENTS = [
    *(None, None, None, "", "  ", "N/A", " N/A", "null", "fine", 'said "no", twice\\'),
    *("two\nlines", "two\r\nlines", '"\n"', "📦⭐", "very long " * 3000),
]
EDGE_CASE_COORDINATES = [0.0, float("nan"), float("inf"), None, 31.5]


def generate_dirty_rows(seed: int = 7) -> dict[Export, list[dict]]:
    """Generate dirty rows for every export. The output is deterministic for a given seed."""
    return _MarketplaceGenerator(seed).rows()


class _MarketplaceGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def rows(self) -> dict[Export, list[dict]]:
        tables = {
            exports.ORDERS: [self.order(n) for n in self.numbers(NUM_ORDERS)],
            exports.ORDER_UPDATES: [self.update(n) for n in range(NUM_ORDERS // 2)],
            exports.ORDER_ITEMS: [
                row for n in self.numbers(NUM_ORDERS + 20) for row in self.items(n)
            ],
            exports.ORDER_PAYMENTS: [
                self.payment(n) for n in self.numbers(NUM_ORDERS + 30)
            ],
            exports.ORDER_REVIEWS: [
                self.review(n) for n in self.numbers(NUM_ORDERS + 10, again=0.2)
            ],
            exports.CUSTOMERS: [
                self.customer(n) for n in self.numbers(NUM_ORDERS + 10)
            ],
            exports.PRODUCTS: [self.product(n) for n in self.numbers(60)],
            exports.SELLERS: [self.seller(n) for n in self.numbers(30)],
            exports.GEOLOCATION: [self.point() for _ in range(150)],
        }
        dirty_tables = {export: self.soiled(rows) for export, rows in tables.items()}
        category_names = {
            "casa": "home",
            " jogo": "games ",
            "longa": "z" * 51,
            "livro": "books",
        }
        translations = [
            dict(zip(exports.CATEGORY_TRANSLATION.columns, pair, strict=True))
            for pair in category_names.items()
        ]
        return {**dirty_tables, exports.CATEGORY_TRANSLATION: translations}

    def numbers(self, count: int, again: float = 0.06) -> list[int]:
        """Return IDs below ``count``, dropping a few and duplicating others with probability ``again``."""
        sampled_ids = [n for n in range(count) if n == 0 or not self.chance(0.04)]
        return sampled_ids + [n for n in sampled_ids[1:] if self.chance(again)]

    def soiled(self, rows: list[dict]) -> list[dict]:
        padded_rows = [
            {name: self.padded(value) for name, value in row.items()} for row in rows
        ]
        with_duplicates = padded_rows + [
            row for row in padded_rows if self.chance(0.05)
        ]
        return self.random.sample(with_duplicates, len(with_duplicates))

    def padded(self, value: object) -> object:
        if not isinstance(value, str) or not self.chance(0.08):
            return value
        return self.pick(["", *PADDING]) + value + self.pick(["", *PADDING])

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, values: list):
        return self.random.choice(values)

    def usually(self, value: object, *edge_cases: object) -> object:
        return self.pick([None, *edge_cases]) if self.chance(0.06) else value

    def key(self, prefix: str, count: int) -> str:
        """Return one of ``count`` IDs, skewed so that the first gets about a third of the rows."""
        return f"{prefix}{0 if self.chance(1 / 3) else self.random.randrange(count)}"

    def money(self) -> object:
        amount = Decimal(self.random.randrange(1, 4000)).scaleb(-2)
        return self.usually(
            amount, Decimal("0.00"), Decimal("-5.00"), Decimal("99999999.99")
        )

    def time(self, timestamp: datetime) -> object:
        fmt = self.pick(["%Y-%m-%d %H:%M:%S"] * 8 + ["%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"])
        return self.usually(timestamp.strftime(fmt), *INVALID_TIMESTAMPS)

    def bought(self, index: int) -> datetime:
        if index % 50 == 49:
            return datetime(2015, 12, 31, 23, 59, 59)
        return datetime(2017, 10, 1, 0, 30) + timedelta(hours=21 * index)

    def order(self, index: int) -> dict:
        purchased_at = self.bought(index)

        def generate_milestone(min_offset: int, max_offset: int) -> object:
            return self.time(
                purchased_at
                + timedelta(hours=6 * self.random.randint(min_offset, max_offset))
            )

        statuses = ["delivered"] * 12 + [
            "Delivered",
            "canceled",
            "shipped",
            "unavailable",
        ]
        return {
            "order_id": f"o{index}",
            "customer_id": self.usually(f"c{index}", "nobody"),
            "order_status": self.usually(self.pick(statuses), "", "s" * 35, "s" * 41),
            exports.PURCHASED_AT: self.time(
                purchased_at + timedelta(hours=self.pick([0, 0, 5]))
            ),
            exports.APPROVED_AT: self.usually(generate_milestone(0, 6), "0001-01-01"),
            exports.SHIPPED_AT: self.usually(generate_milestone(0, 24)),
            exports.DELIVERED_AT: self.usually(
                generate_milestone(-8, 70), None, "9999-12-31T23:59:59"
            ),
            exports.ESTIMATED_DELIVERY_AT: self.time(
                purchased_at.replace(hour=0, minute=0) + timedelta(days=10)
            ),
        }

    def update(self, index: int) -> dict:
        order = self.order(
            3 if self.chance(1 / 3) else self.random.randrange(NUM_ORDERS + 20)
        )
        updated_at = datetime(
            2018, 11, self.random.randint(3, 5), 0, 30, 0, self.pick([0, 7])
        )
        return {"update_id": index * 37 % 1009, "updated_at": updated_at, **order}

    def items(self, index: int) -> list[dict]:
        return [
            {
                "order_id": f"o{index}",
                "order_item_id": item_index + 1,
                "product_id": self.usually(self.key("p", 62), ""),
                "seller_id": self.usually(self.key("s", 32), "s" * 51),
                "shipping_limit_date": self.time(
                    self.bought(index) + timedelta(days=3)
                ),
                "price": self.money(),
                "freight_value": self.money(),
            }
            for item_index in range(300 if index == 0 else self.random.randint(1, 3))
        ]

    def payment(self, index: int) -> dict:
        return {
            "order_id": f"o{index}",
            "payment_sequential": self.pick([1, 1, 2]),
            "payment_type": self.usually("card", "", "t" * 51),
            "payment_installments": self.usually(3, 0),
            "payment_value": self.money(),
        }

    def review(self, index: int) -> dict:
        purchased_at = self.bought(index)
        answered_at = purchased_at + timedelta(
            days=self.pick([-1, 0, 9, 12, 15, 40, 90, 91])
        )
        return {
            "review_id": f"r{index // 2}",
            "order_id": f"o{index}",
            "review_score": self.usually(self.random.randint(1, 5), 0, 7),
            "review_comment_title": self.pick(COMMENTS[:-1]),
            "review_comment_message": self.pick(COMMENTS),
            "review_creation_date": self.time(purchased_at + timedelta(days=12)),
            "review_answer_timestamp": self.time(answered_at),
        }

    def address(self, prefix: str) -> dict:
        return {
            f"{prefix}_zip_code_prefix": self.usually(self.pick(ZIPS)),
            f"{prefix}_city": self.pick(CITIES),
            f"{prefix}_state": self.pick(STATES),
        }

    def customer(self, index: int) -> dict:
        unique_id = self.usually(self.key("u", 200), "", "u" * 51)
        ids = {"customer_id": f"c{index}", "customer_unique_id": unique_id}
        return ids | self.address("customer")

    def seller(self, index: int) -> dict:
        return {"seller_id": f"s{index}", **self.address("seller")}

    def product(self, index: int) -> dict:
        measures = {
            name: (
                self.pick([None, *EDGE_CASE_NUMBERS])
                if index and self.chance(0.2)
                else str(self.random.randint(10, 50))
            )
            for name in exports.LISTING_METRIC_COLUMNS + exports.PACKAGE_SIZE_COLUMNS
        }
        category = self.pick(CATEGORIES)
        return {
            "product_id": f"p{index}",
            "product_category_name": category,
            **measures,
        }

    def point(self) -> dict:
        zip_index = self.random.randrange(len(ZIPS))
        lat, lng = (
            (
                self.pick(EDGE_CASE_COORDINATES)
                if self.chance(0.1)
                else centre - zip_index + self.random.gauss(0, 0.05)
            )
            for centre in (-20, -120)
        )
        return {
            **self.address("geolocation"),
            "geolocation_zip_code_prefix": ZIPS[zip_index].replace("55555", "66666"),
            "geolocation_lat": None if ZIPS[zip_index] == "44444" else lat,
            "geolocation_lng": lng,
        }
