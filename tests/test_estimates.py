"""Test that approximate aggregates stay within their documented error bounds."""

import numpy as np

from tests.support import run_sql, to_sorted_pandas
from tillcast.analytics.estimates import age_group_orders
from tillcast.operators.columns import project
from tillcast.plans import estimates
from tillcast.plans.features_sql import DELIVERY_DAYS
from tillcast.plans.questions_sql import AGE_GROUP_ORDERS, ORDER_GAPS


def assert_close_counts(estimated, exact):
    assert (
        abs(np.array(estimated) - exact) <= np.maximum(0.05 * np.array(exact), 2)
    ).all()


def assert_near_rank(value, values, quantile, slack):
    ranks = 1 + np.flatnonzero(np.sort(values) == value)
    assert abs(ranks - quantile * len(values)).min() <= slack * len(values) + 1


def test_order_gap_quantiles(spark, data_dir):
    gaps = run_sql(data_dir, ORDER_GAPS)["gap_days"].to_numpy()
    result = to_sorted_pandas(
        estimates.approx_order_gap_quantiles(spark, data_dir), "pct"
    )
    assert (list(result.pct), set(result.gap_count)) == (
        [25, 50, 75, 90, 99],
        {len(gaps)},
    )
    for row in result.itertuples():
        assert_near_rank(row.gap_days, gaps, row.pct / 100, slack=0)


def test_delivery_quantiles(spark, data_dir):
    query = f"SELECT shop_id, year(ship_date) AS y, {DELIVERY_DAYS} AS days FROM shipments WHERE days IS NOT NULL"
    groups = run_sql(data_dir, query).to_pandas().groupby(["shop_id", "y"]).days
    result = estimates.approx_delivery_quantiles(spark, data_dir).collect()
    assert {
        (row.shop_id, row.ship_year): row.parcel_count for row in result
    } == groups.size().to_dict()
    for row in result:
        for pct in (50, 90, 99):
            delivery_days = groups.get_group((row.shop_id, row.ship_year))
            assert_near_rank(row[f"p{pct}_days"], delivery_days, pct / 100, slack=0.001)


def test_age_group_orders(spark, data_dir):
    exact = run_sql(data_dir, f"{AGE_GROUP_ORDERS} ORDER BY age_group").to_pandas()
    result = to_sorted_pandas(
        estimates.approx_age_group_orders(spark, data_dir), "age_group"
    )
    assert list(result.row_count) == list(exact.row_count)
    assert_close_counts(result.order_estimate, exact.order_count)
    assert_close_counts(result.customer_estimate, exact.customer_count)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    orders_df = project(spark.range(200_000), order_id="id", customer_id="id % 50000")
    customers_df = project(spark.range(50_000), customer_id="id", age_group="'all'")
    baseline = (
        age_group_orders(orders_df.coalesce(1), customers_df).drop("row_count").first()
    )
    with_duplicates = (
        age_group_orders(orders_df.union(orders_df).repartition(5), customers_df)
        .drop("row_count")
        .first()
    )
    assert baseline == with_duplicates
    assert_close_counts(
        [baseline.order_estimate, baseline.customer_estimate], [200_000, 50_000]
    )


def test_rolling_buyers(spark, data_dir):
    query = """
        SELECT s.shop_id, sales_date, count(customer_id) AS orders, count(DISTINCT customer_id) AS buyers
        FROM daily_sales s
        LEFT JOIN shop_orders o ON o.shop_id = s.shop_id AND order_date BETWEEN sales_date - 30 AND sales_date - 1
        GROUP BY ALL ORDER BY ALL
    """
    exact = run_sql(data_dir, query).to_pandas()
    result = to_sorted_pandas(
        estimates.approx_rolling_buyers(spark, data_dir), "shop_id", "sales_date"
    )
    assert list(result.order_rows_30d) == list(exact.orders)
    assert list(result.buyers_30d == 0) == list(exact.buyers == 0)
    assert_close_counts(result.buyers_30d, exact.buyers)


def test_column_profile(spark, data_dir):
    result = estimates.approx_column_profile(spark, data_dir).toPandas()
    assert result.table_name.nunique() == 12
    for table_name, profile in result.groupby("table_name"):
        source_pdf = run_sql(data_dir, f"FROM {table_name}").to_pandas()[
            profile.column_name
        ]
        assert (set(profile.row_count), list(profile.null_count)) == (
            {len(source_pdf)},
            list(source_pdf.isna().sum()),
        )
        assert (
            profile.distinct_estimate <= profile.row_count - profile.null_count
        ).all()
        assert_close_counts(profile.distinct_estimate, source_pdf.nunique())


def test_top_products(spark, data_dir):
    line_counts = (
        run_sql(data_dir, "FROM order_items").to_pandas().product_id.value_counts()
    )
    result = estimates.approx_top_products(spark, data_dir).toPandas()
    assert set(line_counts.index[line_counts >= 0.002 * line_counts.sum()]) <= set(
        result.product_id
    )
    assert set(line_counts.index[line_counts >= 0.001 * line_counts.sum()]) >= set(
        result.product_id
    )
    assert set(result.total_lines) == {line_counts.sum()}
    np.testing.assert_allclose(
        result.line_estimate,
        line_counts.loc[result.product_id],
        atol=0.001 * line_counts.sum(),
    )
