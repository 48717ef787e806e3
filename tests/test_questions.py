"""Tests for the business questions, using small inputs with hand-computed results."""

import pytest

from tests.support import day, make_df
from tillcast.analytics import questions


def test_median_order_gap_pools_customers_and_counts_same_day_orders_as_zero(spark):
    days_by_customer = {1: (1, 1, 4), 2: (1, 11, 12), 3: (5,), None: (1, 20)}
    rows = [
        (customer, day(number))
        for customer, numbers in days_by_customer.items()
        for number in numbers
    ]
    result = questions.median_order_gap(
        make_df(spark, "shop_orders", "customer_id order_date", *rows)
    )
    assert tuple(result.first()) == (4, 2.0)


@pytest.mark.parametrize(
    ("measure", "revenue"),
    [(questions.DOUBLED_UNIT_PRICE, 80), (questions.CHARGED_AMOUNT, 120)],
)
def test_region_revenue_requires_home_zip_and_counts_duplicates(
    spark, measure, revenue
):
    result = questions.region_revenue(
        make_df(
            spark,
            "shop_orders",
            "order_id customer_id zip",
            (1, 1, "home"),
            (1, 1, "home"),
            (2, 1, "work"),
        ),
        make_df(
            spark, "order_items", "order_id quantity unit_price", (1, 3, 10), (2, 1, 99)
        ),
        make_df(spark, "customers", "customer_id zip", (1, "home")),
        make_df(
            spark,
            "zip_regions",
            "zip region",
            ("home", "North"),
            ("home", "North"),
            ("work", "South"),
        ),
        measure,
    )
    assert list(map(tuple, result.collect())) == [(1, "North", revenue)]


def test_return_rate_counts_order_line_once_per_matching_return(spark):
    result = questions.return_rate_by_size(
        make_df(spark, "products", "product_id product_size", (1, "M")),
        make_df(spark, "order_items", "order_id product_id", (1, 1), (2, 1)),
        make_df(
            spark, "product_returns", "order_id product_id", (1, 1), (1, 1), (None, 1)
        ),
    )
    assert tuple(result.first()) == (1, "M", 2, 3, pytest.approx(2 / 3))
