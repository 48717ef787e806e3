"""A small synthetic dataset of edge cases that the schemas allow but real data rarely contains.

Nullable columns are often null, a third of each feed is skewed to one key, and rows are heavily duplicated.
"""

from __future__ import annotations

import math
import random
import unicodedata
from datetime import date, datetime, time, timedelta

REGIONS = [
    "Hanoi",
    "hanoi",
    "Hanoi ",
    "Hà Nội",
    unicodedata.normalize("NFD", "Hà Nội"),
    "HCM",
    "Unknown",
    "North",
    "",
]

# Synthetic strings that stress quoting, escaping and encoding.
TEXTS = [
    *("", " ", " padded ", "null", "#1 😀", "\ufeffmark", "nul\0byte"),
    *(
        '"',
        '""',
        'say "hi", twice',
        "back\\slash\\",
        '\\"',
        "\n",
        "one\ntwo",
        "one\r\ntwo",
        "bare\rreturn\r",
    ),
]
SIGNUPS = [
    "2020-02-29",
    " 2021-03-04 ",
    "2021-02-29",
    "2021-3-4",
    "04/03/2021",
    "",
    "2021-03-04\n",
    "2021-03-04 10:00",
]


def _days(start: date, count: int) -> list[date]:
    return [start + timedelta(offset) for offset in range(count)]


def _generate_sales(rng: random.Random) -> list[dict]:
    def make_shop_sales(
        shop_id: int, days: list[date], base_revenue: float
    ) -> list[dict]:
        amounts = [
            base_revenue * (1 + 0.4 * (d.weekday() >= 5)) * math.exp(rng.gauss(0, 0.1))
            for d in days
        ]
        return [
            {
                "shop_id": shop_id,
                "sales_date": d,
                "revenue": round(x, 2),
                "cogs": round(x * rng.uniform(0.6, 1.1), 2),
            }
            for d, x in zip(days, amounts)
        ]

    long_history = make_shop_sales(
        1, [d for d in _days(date(2019, 6, 1), 1325) if rng.random() > 0.04], 1000
    )
    for index in (0, 1, 400, *range(1020, 1060), *range(1100, 1200, 7)):
        long_history[index]["revenue"] = rng.choice([-1.0, -25.5])
    for index in (3, 20, 500, 501, 1240):
        long_history[index] |= {"revenue": 0.0, "cogs": -0.5}
    constant = [
        row | {"revenue": 70.1, "cogs": 0.0}
        for row in make_shop_sales(2, _days(date(2021, 12, 1), 380), 1)
    ]
    single_day = make_shop_sales(3, [date(2011, 12, 30)], 50)
    year_gap = make_shop_sales(
        4, _days(date(2018, 12, 20), 12) + _days(date(2020, 1, 1), 366), 300
    )
    minimal_history = make_shop_sales(
        5, _days(date(2021, 7, 1) - timedelta(369), 380), 200
    )
    after_cutoff = make_shop_sales(
        6,
        _days(date(2023, 1, 1), 5) + _days(date(2024, 2, 5), 20) + [date(2025, 1, 1)],
        80,
    )
    return (
        long_history + constant + single_day + year_gap + minimal_history + after_cutoff
    )


def edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def skewed_key(max_key: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_key)

    def random_event_date() -> date:
        start, n_days = rng.choice(
            [(date(2020, 1, 1), 1110), (date(2021, 6, 15), 40), (date(2022, 12, 1), 45)]
        )
        return start + timedelta(rng.randrange(n_days))

    def random_load_time(event_date: date) -> datetime:
        delay = timedelta(rng.choice([-2, 0, 1, 1, 1, 2, 29, 400]))
        return datetime.combine(event_date + delay, time(2, 0, 0, rng.randrange(3)))

    def random_amount() -> float:
        return round(rng.uniform(-5, 200), 2)

    def generate_rows(
        count: int, make_row, required_columns: str, add_duplicates: bool = True
    ) -> list[dict]:
        rows = [
            {
                name: (
                    x
                    if name in required_columns.split() or rng.random() > 0.12
                    else None
                )
                for name, x in make_row(n).items()
            }
            for n in range(1, count + 1)
        ]
        if add_duplicates:
            rows += rng.choices(rows, k=count // 10) + [rows[0]] * (count // 10)
            redelivered = [
                row
                for row in rng.sample(rows[:count], count // 10)
                if "loaded_at" in row
            ]
            rows += [
                row | {"loaded_at": row["loaded_at"] + timedelta(3)}
                for row in redelivered
            ]
        return rows

    def make_order(n: int) -> dict:
        order_date = random_event_date()
        return {
            "order_id": n if n <= 500 else skewed_key(500),
            "shop_id": skewed_key(7),
            "customer_id": skewed_key(45),
            "order_date": order_date,
            "zip": f"{skewed_key(12):05d}",
            "order_status": rng.choice(
                ["delivered", "shipped", "cancelled", "Cancelled", "cancelled "]
            ),
            "payment_method": rng.choice(["card", "cod", "COD"]),
            "installments": rng.choice([0, 1, 3]),
            "payment_value": random_amount(),
            "loaded_at": random_load_time(order_date) + timedelta(seconds=n),
        }

    def make_order_item(_: int) -> dict:
        return {
            "order_id": skewed_key(520),
            "product_id": skewed_key(25),
            "quantity": rng.randint(-1, 4),
            "unit_price": random_amount(),
            "promo_id": rng.choice(
                [None, "", f"P{skewed_key(70)}", f"P{skewed_key(70)}"]
            ),
        }

    def make_product(n: int) -> dict:
        return {
            "product_id": n if n < 20 else 100 + n,
            "category": rng.choice(["Áo, nam", "Shoes", "shoes", "Unknown"]),
            "segment": rng.choice(["basic", "premium", "premium "]),
            "product_size": rng.choice(["S", "M", "L"]),
            "price": rng.choice([0.0, random_amount(), random_amount()]),
            "cogs": random_amount(),
        }

    def make_customer(n: int) -> dict:
        age_group = rng.choice(["18-24", "25-34", "55+"])
        signup_date = SIGNUPS[n % len(SIGNUPS)]
        return {
            "customer_id": n,
            "zip": f"{skewed_key(12):05d}",
            "age_group": age_group,
            "signup_date": signup_date,
        }

    def make_zip_region(n: int) -> dict:
        return {
            "entry_no": 100 - n,
            "zip": f"{skewed_key(10):05d}",
            "region": rng.choice(REGIONS),
        }

    def make_return(n: int) -> dict:
        return_date = random_event_date()
        return {
            "return_id": f"R{n}",
            "shop_id": skewed_key(7),
            "order_id": skewed_key(520),
            "product_id": skewed_key(25),
            "return_date": return_date,
            "return_reason": rng.choice(["size", "Size", "late"]),
            "return_quantity": rng.randint(0, 3),
            "refund_amount": random_amount(),
            "loaded_at": random_load_time(return_date),
        }

    def make_review(n: int) -> dict:
        review_date = random_event_date()
        return {
            "review_id": n,
            "shop_id": rng.choice([1, 1, 2, 4, 7]),
            "customer_id": skewed_key(45),
            "review_date": review_date,
            "rating": rng.choice([0, 1, 2, 3, 4, 5, 10]),
            "review_text": rng.choice(TEXTS),
            "loaded_at": random_load_time(review_date),
        }

    def make_shipment(_: int) -> dict:
        ship_date = random_event_date()
        return {
            "order_id": skewed_key(520),
            "shop_id": skewed_key(7),
            "ship_date": ship_date,
            "delivery_date": ship_date + timedelta(rng.choice([-2, 0, 1, 2, 3, 5, 90])),
            "shipping_fee": random_amount(),
            "loaded_at": random_load_time(ship_date),
        }

    def make_promotion(n: int) -> dict:
        start = random_event_date()
        return {
            "promo_id": f"P{n}",
            "shop_id": skewed_key(7),
            "start_date": rng.choice([start] * 19 + [date(1970, 1, 1)]),
            "end_date": rng.choice(
                [start + timedelta(days) for days in (-3, 0, 5, 20, 70)] * 3
                + [date.max]
            ),
            "promo_type": rng.choice(["percentage", "fixed", "Percentage", "bundle"]),
            "discount_value": float(rng.randint(0, 40)),
            "min_order_value": rng.choice([0.0, 0.5, 100.0, 250.0]),
            "stackable_flag": rng.choice([0, 0, 1, -1]),
            "promo_channel": rng.choice(["web", "Web", "app"]),
        }

    def make_inventory_snapshot(_: int) -> dict:
        count_columns = (
            "stock_on_hand",
            "units_received",
            "units_sold",
            "stockout_days",
        )
        return {
            "shop_id": skewed_key(7),
            "snapshot_date": random_event_date().replace(day=rng.choice([15, 28])),
            "product_id": skewed_key(25),
            **{name: rng.randint(-3, 30) for name in count_columns},
            **{
                name: rng.random()
                for name in ("fill_rate", "days_of_supply", "sell_through_rate")
            },
            **{
                name: rng.randint(0, 1)
                for name in ("stockout_flag", "overstock_flag", "reorder_flag")
            },
        }

    def make_web_traffic(_: int) -> dict:
        traffic_date = random_event_date()
        return {
            "shop_id": skewed_key(7),
            "traffic_date": traffic_date,
            "traffic_source": rng.choice(
                ["direct", "email", "organic search", "Direct", "affiliate"]
            ),
            **{
                name: rng.randint(0, 500)
                for name in ("sessions", "unique_visitors", "page_views")
            },
            "bounce_rate": rng.uniform(-0.05, 1.1),
            "avg_session_duration_sec": rng.choice([1e-5, 3e7, rng.uniform(0, 300)]),
            "loaded_at": random_load_time(traffic_date),
        }

    return {
        "daily_sales": _generate_sales(rng),
        "shop_orders": generate_rows(600, make_order, "order_id shop_id loaded_at"),
        "order_items": generate_rows(1500, make_order_item, "order_id"),
        "products": generate_rows(22, make_product, "product_id", add_duplicates=False),
        "customers": generate_rows(
            40, make_customer, "customer_id", add_duplicates=False
        ),
        "zip_regions": generate_rows(
            30, make_zip_region, "entry_no", add_duplicates=False
        ),
        "product_returns": generate_rows(400, make_return, "shop_id loaded_at"),
        "reviews": generate_rows(600, make_review, "review_id shop_id loaded_at"),
        "shipments": generate_rows(700, make_shipment, "shop_id loaded_at"),
        "promotions": generate_rows(
            60, make_promotion, "promo_id shop_id", add_duplicates=False
        ),
        "inventory": generate_rows(300, make_inventory_snapshot, "shop_id"),
        "web_traffic": generate_rows(700, make_web_traffic, "shop_id loaded_at"),
    }
