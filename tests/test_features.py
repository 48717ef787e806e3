"""Test each feature group against hand-computed values and check invariants of the full feature table."""

from datetime import date

import pytest

from tests.support import assert_same_rows, column, day, make_df
from tillcast.features.geography import daily_concentration, reviews_by_region
from tillcast.features.history import add_history_features
from tillcast.features.holidays import Holidays, add_holiday_features
from tillcast.features.inventory import inventory_signal
from tillcast.features.promotions import add_effective_rate, promotion_signal
from tillcast.features.reviews import review_signal
from tillcast.features.shipments import shipment_signal
from tillcast.features.table import (
    FEATURES,
    InvalidSalesError,
    build_features,
    validate_sales,
    write_features,
    append_forecast_days,
)
from tillcast.features.traffic import find_sources, traffic_signal
from tillcast.operators.columns import extend
from tillcast.operators.series import PER_SHOP
from tillcast.operators.signals import attach_feature_sources
from tillcast.sources.stored import StoredTable
from tillcast.sources.tables import TableReader


def make_sales(spark, *dates):
    return make_df(
        spark,
        "daily_sales",
        "shop_id sales_date revenue cogs",
        *((1, sales_date, 1, 1) for sales_date in dates),
    )


@pytest.fixture
def four_days(spark):
    return make_sales(spark, *map(day, (1, 2, 3, 4)))


def test_days_to_tet_and_tet_holiday_flag(spark):
    sales_df = make_sales(
        spark, date(2022, 1, 31), date(2022, 2, 1), date(2022, 2, 2), date(2024, 2, 11)
    )
    features_df = add_holiday_features(sales_df)
    assert column(features_df, "days_to_tet") == [1, 0, 354, 365]
    assert column(features_df, "is_tet_holiday") == [0, 1, 0, 0]


def test_december_pre_holiday_flag_requires_booked_sales_in_next_year(spark):
    december_df = make_sales(spark, date(2022, 12, 30))
    next_year_df = make_sales(spark, date(2023, 6, 1))
    assert column(add_holiday_features(december_df), "is_pre_holiday") == [0]
    assert column(
        add_holiday_features(december_df.union(next_year_df)), "is_pre_holiday"
    ) == [1, 0]
    forecast_df = add_holiday_features(
        append_forecast_days(december_df, next_year_df), booked="is_booked"
    )
    assert column(forecast_df, "is_pre_holiday") == [0, 0]


def test_supports_custom_holiday_calendar(spark):
    sales_df = make_sales(spark, date(2030, 12, 31), date(2031, 1, 2), date(2033, 1, 2))
    features_df = add_holiday_features(
        sales_df, holidays=Holidays(tet_dates=(), fixed=((12, 31),))
    )
    assert (
        column(features_df, "is_holiday"),
        column(features_df, "is_post_holiday"),
    ) == ([1, 0, 0], [0, 1, 0])


def test_history_features_use_row_based_windows_and_skip_missing_target(spark):
    rows = [
        (1, day(day_number), revenue)
        for day_number, revenue in ((1, 10), (2, 20), (30, 40), (31, 80))
    ]
    features_df = add_history_features(
        make_df(spark, "daily_sales", "shop_id sales_date revenue", *rows).drop("cogs")
    )
    values = features_df.toArrow().sort_by("sales_date").to_pydict()
    assert len(values) == 3 + 29
    assert values["revenue_roll_mean_7"] == pytest.approx([None, 10, 15, 70 / 3])
    assert values["revenue_roll_std_7"] == pytest.approx(
        [0, 0, 7.071, 15.275], abs=1e-3
    )
    assert values["revenue_ewm7"] == pytest.approx([None, 10, 12.5, 19.375])


def test_imputes_rating_for_days_without_reviews(spark, four_days):
    reviews_df = make_df(
        spark, "reviews", "shop_id review_date rating", (1, day(1), 5), (1, day(3), 1)
    )
    features_df = attach_feature_sources(four_days, PER_SHOP, review_signal(reviews_df))
    assert column(features_df, "rev_avg_rating_lag1") == [3, 3, 5, 3]
    assert column(features_df, "rev_count_lag1") == [0, 0, 1, 0]


def test_forward_fills_delivery_times_but_not_counts(spark, four_days):
    rows = (1, 1, day(1), day(5)), (2, 1, day(1), None), (3, 1, day(3), day(5))
    shipments_df = make_df(
        spark, "shipments", "order_id shop_id ship_date delivery_date", *rows
    )
    features_df = attach_feature_sources(
        four_days, PER_SHOP, shipment_signal(shipments_df)
    )
    assert column(features_df, "ship_avg_delivery_days_lag1") == [3, 3, 4, 4]
    assert column(features_df, "ship_count_lag1") == [0, 0, 2, 0]


def test_unmatched_customer_counts_as_separate_region(spark):
    reviews_df = make_df(
        spark,
        "reviews",
        "shop_id review_date customer_id",
        *[(1, day(1), 1)] * 3,
        (1, day(1), 2),
    )
    regions_df = spark.createDataFrame(
        [(1, "Hanoi")], "customer_id bigint, region string"
    )
    concentration_df = daily_concentration(reviews_by_region(reviews_df, regions_df))
    assert tuple(concentration_df.first()) == (1, day(1), 0.625, 0.75, 2, 0.75, 1)


def test_effective_rates(spark):
    rows = (
        ("a", "percentage", 20, None),
        ("b", "fixed", 50, 200),
        ("c", "fixed", 50, 0),
        ("d", "fixed", 50, None),
    )
    rates_df = add_effective_rate(
        make_df(
            spark,
            "promotions",
            "promo_id promo_type discount_value min_order_value",
            *rows,
        )
    )
    assert column(rates_df, "effective_rate", "promo_id") == [0.2, 0.25, 50, None]


def test_promotion_date_ranges_are_inclusive_and_unknown_rates_stay_null(
    spark, four_days
):
    promotions_df = make_df(
        spark,
        "promotions",
        "shop_id start_date end_date",
        (1, day(2), day(3)),
        (1, day(3), day(4)),
    )
    features_df = attach_feature_sources(
        four_days, PER_SHOP, promotion_signal(promotions_df, four_days)
    )
    assert column(features_df, "promo_n_active") == [0, 1, 2, 1]
    assert column(features_df, "promo_max_eff_rate") == [0, None, None, None]


def test_inventory_uses_only_latest_snapshot_of_previous_month(spark):
    snapshots = (1, date(2022, 1, 15), 9), (1, date(2022, 1, 31), 4)
    sales_df = make_sales(
        spark, date(2022, 1, 31), date(2022, 2, 1), date(2022, 2, 28), date(2022, 3, 1)
    )
    inventory_df = make_df(
        spark, "inventory", "shop_id snapshot_date stock_on_hand", *snapshots
    )
    features_df = attach_feature_sources(
        sales_df, PER_SHOP, inventory_signal(inventory_df)
    )
    assert column(features_df, "inv_stock_on_hand") == [None, 4, 4, None]


def test_infers_traffic_sources_from_data(spark, four_days):
    rows = (1, day(1), "shop's app.v2", 7), (1, day(3), "mail", 1), (1, day(3), None, 1)
    traffic_df = make_df(
        spark, "web_traffic", "shop_id traffic_date traffic_source sessions", *rows
    )
    features_df = attach_feature_sources(
        four_days,
        PER_SHOP,
        traffic_signal(traffic_df, sources=find_sources(traffic_df)),
    )
    assert column(features_df, "wt_src_shop's_app.v2") == [None, None, 7, None]


@pytest.mark.parametrize(
    ("second", "message"),
    [((1, day(1), 2, 2), "repeated"), ((1, day(2), 2, None), "has a null")],
)
def test_rejects_sales_with_duplicate_dates_or_nulls(spark, second, message):
    with pytest.raises(InvalidSalesError, match=message):
        validate_sales(
            make_df(
                spark,
                "daily_sales",
                "shop_id sales_date revenue cogs",
                (1, day(1), 1, 1),
                second,
            )
        )


def test_features_do_not_leak_from_future_sales_or_other_shops(
    spark, awkward_dir, tmp_path
):
    tables = TableReader(spark, awkward_dir)
    baseline_df = write_features(
        build_features(tables["daily_sales"], tables), str(tmp_path)
    )
    assert StoredTable(spark, str(tmp_path)).notes() == {"features": list(FEATURES)}
    assert len(FEATURES) == 152

    target_overrides = {
        target: f"IF(sales_date >= DATE '2022-06-01', 9e9, {target})"
        for target in ("revenue", "cogs")
    }
    perturbed_df = build_features(
        extend(tables["daily_sales"].filter("shop_id = 1"), **target_overrides), tables
    )

    history_filter = "shop_id = 1 AND sales_date <= DATE '2022-06-01'"
    assert_same_rows(
        perturbed_df.filter(history_filter).drop(*target_overrides),
        baseline_df.filter(history_filter).drop(*target_overrides),
    )
