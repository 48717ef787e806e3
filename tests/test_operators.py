from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, column, day, to_sorted_pandas
from tillcast.functions.arrays import scan
from tillcast.functions.literals import literal, quoted
from tillcast.functions.numbers import round_to_cents
from tillcast.operators.columns import aggregate, project
from tillcast.operators.intervals import split_intervals_by_month
from tillcast.operators.joins import count_rows_per_key, join_dimension
from tillcast.operators.ranking import (
    select_top_group,
    get_latest_per_key,
    flag_duplicates,
    rank_groups,
)
from tillcast.operators.recursion import (
    to_padded_array,
    attach_future_inputs,
    forecast_recursively,
)
from tillcast.operators.series import SeriesSpec
from tillcast.operators.sketches import find_heavy_hitters
from tillcast.operators.smoothing import EwmSpec, add_lagged_ewm
from tillcast.operators.trailing import RollingStat, add_rolling_stats


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = {"it's": "it's a \\ 'test' %s", "a.b`c": 0.1, "day": date(2024, 2, 29)}
    row = (
        spark.range(1)
        .selectExpr(
            *(f"{literal(value)} AS {quoted(name)}" for name, value in values.items())
        )
        .first()
    )
    assert row.asDict() == values


def test_round_to_cents_rounds_half_to_even(spark):
    amounts = spark.createDataFrame([(0.125,), (0.375,), (1.015,)], "x double")
    assert column(project(amounts, ["x"], cents=round_to_cents("x")), "cents", "x") == [
        0.12,
        0.38,
        1.01,
    ]


@pytest.mark.parametrize("span", [2, 7, 30, 5000])
def test_lagged_ewm_matches_pandas_on_long_series_with_gaps(spark, span):
    rng = np.random.default_rng(span)
    values = rng.lognormal(8, 1, 4000)
    values[:3] = values[900:2300] = values[rng.random(4000) < 0.3] = np.nan
    df = spark.createDataFrame(pd.DataFrame({"position": range(4000), "x": values}))

    result = add_lagged_ewm(
        df, SeriesSpec((), "position"), {"mean": EwmSpec("x", span)}
    )

    expected = pd.Series(values).ewm(span=span, adjust=False).mean().shift()
    np.testing.assert_allclose(
        to_sorted_pandas(result, "position")["mean"], expected, rtol=1e-10
    )


def test_ewm_of_constant_series_is_exact(spark):
    result = add_lagged_ewm(
        spark.range(3000), SeriesSpec((), "id"), {"mean": EwmSpec("123456.78D", 7)}
    )
    assert set(column(result, "mean", "id")) == {None, 123456.78}


def test_rolling_stats_match_native_windows_even_after_an_outlier(spark):
    series = SeriesSpec((), "id")
    df = project(
        spark.range(300),
        ["id"],
        x="CASE WHEN id = 20 THEN 1e18 WHEN id % 60 < 45 THEN 1e6 + sin(id) END",
    )
    stats, expected_exprs = {}, {}
    for size in (1, 7, 10, 91):
        stats |= {
            f"mean{size}": RollingStat("x", size),
            f"std{size}": RollingStat("x", size, deviation=True),
        }
        window = series.previous_rows(size)
        expected_exprs |= {
            f"mean{size}": f"avg(x) {window}",
            f"std{size}": f"coalesce(stddev_samp(x) {window}, 0)",
        }
    assert_same_rows(
        add_rolling_stats(df, series, stats), project(df, df.columns, **expected_exprs)
    )


@pytest.fixture
def skewed_facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 1, and another third have a null key."""
    return project(
        spark.range(30_000, numPartitions=8),
        key="CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END",
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, as_if_large, skewed_facts, how):
    dimension = project(spark.range(20_000), key="int(id)", label="concat('k', id)")
    assert_same_rows(
        join_dimension(skewed_facts, dimension, ["key"], how),
        skewed_facts.join(dimension, "key", how),
    )


def test_salted_join_spreads_hot_keys_across_partitions(
    spark, as_if_large, skewed_facts
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_dimension(
            skewed_facts, project(spark.range(20_000), key="id", label="id"), ["key"]
        )
        key_partitions = project(
            joined, ["key"], task="spark_partition_id()"
        ).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert key_partitions[key_partitions.key == 1].task.nunique() >= 4
    assert key_partitions[key_partitions.key.isna()].task.nunique() >= 4


def test_heavy_hitter_error_bounds_hold_when_sketch_overflows(spark):
    key_expr = "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 WHEN id % 250 = 2 THEN -3 ELSE id END"
    result = to_sorted_pandas(
        find_heavy_hitters(spark.range(200_000, numPartitions=4), key_expr, share=0.01),
        "item",
    )
    assert list(result["item"]) == [-2, -1]
    assert set(result.total) == {200_000}
    np.testing.assert_allclose(result.estimate, [2000, 4000], atol=200_000 * 0.01 / 8)


def test_ties_break_by_smallest_label_despite_floating_point_error(spark):
    rows = [(None, 0.3), ("b", 0.1 + 0.2), ("B", 0.3), ("a", None)]
    groups = spark.createDataFrame(rows, "label string, value double")
    assert select_top_group(groups, "value", ["label"]).first().label == "B"
    assert column(rank_groups(groups, "value", ["label"]), "label", "rank_no") == [
        "B",
        "b",
        None,
        "a",
    ]


def test_latest_per_key_preserves_nulls(spark):
    versions = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, None), (2, 1, "only")], ["key", "version", "value"]
    )
    assert column(get_latest_per_key(versions, ["key"], "version"), "value", "key") == [
        None,
        "only",
    ]


def test_flag_duplicates_leaves_one_earliest_row_unflagged_per_large_group(
    spark, as_if_large
):
    df = project(
        spark.range(1000, numPartitions=7),
        content="nullif(id % 3, 0)",
        arrival="id % 5",
    )
    flagged = flag_duplicates(df, "arrival").toPandas()
    assert len(flagged) == 1000
    assert list(flagged[~flagged.is_repeat].arrival) == [0, 0, 0]


def test_intervals_are_split_by_month_and_clamped(spark):
    intervals = spark.createDataFrame(
        [
            (date(1970, 1, 1), date.max),
            (day(9), day(8)),
            (None, day(8)),
            (day(100), day(110)),
        ],
        "a date, b date",
    )
    result = split_intervals_by_month(
        intervals,
        "a",
        "b",
        within=spark.createDataFrame([(day(5),), (day(40),)], "d date"),
    )
    assert sorted(map(tuple, result.collect())) == [
        (day(5), day(31)),
        (day(32), day(40)),
    ]


def test_recursive_forecast_batches_series_of_different_lengths_and_horizons(spark):
    series = SeriesSpec(("key",), "day")
    history = spark.createDataFrame(
        [("a", day(1), 1.0), ("a", day(2), 2.0), ("b", day(2), 10.0)],
        ["key", "day", "x"],
    )
    future = spark.createDataFrame(
        [("a", day(4)), ("a", day(3)), ("b", day(3)), ("c", day(3))],
        "key string, day date",
    )
    states = aggregate(
        history, ["key"], recent="sort_array(collect_list(struct(day, x)))"
    )

    def make_predictor(batch):
        day_of_month = to_padded_array(batch["extra"])
        return (
            lambda step, recent_values: np.nansum(recent_values, axis=-1)
            + day_of_month[:, step]
        )

    forecast_inputs = attach_future_inputs(
        states, future, series, extra="array(day(day))"
    ).coalesce(1)
    result = forecast_recursively(forecast_inputs, series, ["x"], 2, make_predictor)
    assert sorted(map(tuple, result.collect())) == [
        ("a", day(3), 6.0),
        ("a", day(4), 12.0),
        ("b", day(3), 13.0),
    ]


def test_scan_returns_all_intermediate_states_for_any_length(spark):
    running_totals = scan("sequence(1, int(id))", "0", lambda acc, x: f"{acc} + {x}")
    for length, states in project(
        spark.range(1, 70), ["id"], states=running_totals
    ).collect():
        assert states == list(np.arange(length + 1).cumsum())


def test_count_rows_per_key_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("tillcast.operators.joins._COUNTED_BYTES", 800, raising=False)
    num_rows = 200 * spark.sparkContext.defaultParallelism
    left = spark.range(num_rows).selectExpr("IF(id < 50, NULL, id) AS key")
    counts = count_rows_per_key(
        left, spark.range(60).selectExpr("least(id, 50) AS key"), ["key"]
    )
    assert counts.rdd.getNumPartitions() == num_rows // 100
    unmatched_counts = [
        *((key, 0, 1) for key in range(50)),
        *((key, 1, 0) for key in range(51, num_rows)),
    ]
    assert set(counts.collect()) == {(None, 50, 0), (50, 1, 10), *unmatched_counts}
