"""Test splits, metrics and ridge models against reference computations."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    column,
    day,
    make_df,
    run_sql,
    to_sorted_pandas,
)
from tillcast.features.matrix import TREND_INPUTS
from tillcast.models.metrics import add_ensemble_weights, compute_metrics
from tillcast.models.splits import DEFAULT_FOLDS, sample_days, split_at_cutoff
from tillcast.operators.columns import extend, project
from tillcast.plans import baselines, trend
from tillcast.plans.feature_tables_sql import USABLE_FEATURES
from tillcast.settings import TARGETS
from tillcast.sources.stored import StoredTable


def least_squares_ridge(x, y, penalty=500):
    """Fit ridge as OLS augmented with one row per feature. Return the coefficients and a predict function."""
    x, y = np.array(x, float), np.array(y, float)
    stddevs = np.where(np.ptp(x, axis=0) < 1e-9, np.inf, x.std(axis=0))
    x_augmented = np.vstack(
        [(x - x.mean(axis=0)) / stddevs, np.sqrt(penalty) * np.eye(x.shape[1])]
    )
    coefficients = np.linalg.lstsq(
        x_augmented, np.concatenate([y - y.mean(), np.zeros(x.shape[1])])
    )[0]
    return (
        coefficients,
        lambda x_new: y.mean()
        + (np.array(x_new, float) - x.mean(axis=0)) / stddevs @ coefficients,
    )


@pytest.fixture(scope="module")
def matrix(data_dir) -> pd.DataFrame:
    return (
        run_sql(data_dir, f"{USABLE_FEATURES} ORDER BY shop_id, sales_date")
        .to_pandas()
        .fillna(0)
    )


def fit_reference_trend(train_pdf, target, penalty=500):
    return least_squares_ridge(
        train_pdf[list(TREND_INPUTS)], train_pdf[f"log_{target}"], penalty
    )


def test_trend_coefficients_are_stored_with_scaling_parameters(
    spark, data_dir, matrix, tmp_path
):
    result = trend.ridge_trend_coefficients(spark, data_dir, str(tmp_path))
    stored_pdf = StoredTable(spark, f"{tmp_path}/trend_coefficients").read().toPandas()
    train_by_shop = matrix[matrix.split_name == "train"].groupby("shop_id")
    assert result.count() == len(train_by_shop) * 2 * 24
    for (shop_id, target), terms in stored_pdf.set_index("term").groupby(
        ["shop_id", "target"]
    ):
        shop_pdf = train_by_shop.get_group(shop_id)
        feature_cols = list(TREND_INPUTS)
        np.testing.assert_allclose(
            terms.coefficient[feature_cols],
            fit_reference_trend(shop_pdf, target)[0],
            atol=1e-10,
        )
        np.testing.assert_allclose(
            terms["mean"][feature_cols], shop_pdf[feature_cols].mean(), atol=1e-10
        )
        np.testing.assert_allclose(
            terms.deviation[feature_cols],
            shop_pdf[feature_cols].std(ddof=0),
            atol=1e-10,
        )
        assert terms.coefficient["intercept"] == pytest.approx(
            shop_pdf[f"log_{target}"].mean()
        )


def test_trend_holdout(spark, data_dir, matrix):
    expected = []
    for _, shop_pdf in matrix.groupby("shop_id"):
        train = shop_pdf[shop_pdf.split_name == "train"]
        holdout = shop_pdf[shop_pdf.split_name == "validation"]
        for target in sorted(TARGETS) if len(train) else ():
            expected += zip(
                holdout[target],
                fit_reference_trend(train, target)[1](holdout[list(TREND_INPUTS)]),
            )
    result = to_sorted_pandas(
        trend.ridge_trend_holdout(spark, data_dir), "shop_id", "target", "sales_date"
    )
    np.testing.assert_allclose(result[["actual", "trend_log"]], expected, rtol=1e-9)
    np.testing.assert_allclose(result.predicted, np.expm1(result.trend_log.clip(0)))


def test_penalty_search(spark, data_dir, matrix):
    def compute_fold_rmse(shop_pdf, target, penalty, fold):
        fold_size = len(shop_pdf) // 4
        train = shop_pdf[: -(4 - fold) * fold_size]
        test = shop_pdf[-(4 - fold) * fold_size :][:fold_size]
        predicted = fit_reference_trend(train, target, penalty)[1](
            test[list(TREND_INPUTS)]
        ).clip(0)
        return np.sqrt(np.mean((predicted - test[f"log_{target}"]) ** 2))

    result = to_sorted_pandas(
        trend.cross_validate_ridge_penalties(spark, data_dir), "penalty"
    )
    assert len(result) == 8 * (matrix.groupby("shop_id").size() >= 4).sum()
    for (shop_id, target), cv_results in result.groupby(["shop_id", "target"]):
        shop_pdf = matrix[matrix.shop_id == shop_id]
        errors = np.array(
            [
                np.mean(
                    [compute_fold_rmse(shop_pdf, target, p, fold) for fold in (1, 2, 3)]
                )
                for p in cv_results.penalty
            ]
        )
        np.testing.assert_allclose(cv_results.cv_log_rmse, errors, atol=1e-9)
        assert list(cv_results.penalty[cv_results.is_best]) == [
            cv_results.penalty[errors <= errors.min() + 1e-9].max()
        ]


def test_recursive_ridge_forecast_matches_day_by_day_reference(spark, data_dir):
    def build_feature_vector(log_targets, index, weekday):
        fourier_terms = [
            trig_fn(2 * np.pi * k * weekday / 7)
            for k in (1, 2)
            for trig_fn in (np.sin, np.cos)
        ]
        return [
            value for lag in (1, 7, 28, 91, 365) for value in log_targets[index - lag]
        ] + fourier_terms

    history = run_sql(
        data_dir, "FROM daily_sales WHERE sales_date < DATE '2023-01-01' ORDER BY ALL"
    ).to_pandas()
    expected = []
    for _, shop_pdf in (
        history.groupby("shop_id")
        .filter(lambda group: len(group) >= 730)
        .groupby("shop_id")
    ):
        log_targets, dates = np.log1p(
            shop_pdf[list(TARGETS)].clip(0)
        ).values.tolist(), list(shop_pdf.sales_date)
        x = [
            build_feature_vector(log_targets, index, dates[index].weekday())
            for index in range(365, len(log_targets))
        ]
        models = [least_squares_ridge(x, y)[1] for y in np.transpose(log_targets[365:])]
        for forecast_date in pd.date_range("2023-01-01", "2024-07-01"):
            log_targets.append(
                [
                    max(
                        predict(
                            build_feature_vector(
                                log_targets, len(log_targets), forecast_date.weekday()
                            )
                        ),
                        0,
                    )
                    for predict in models
                ]
            )
        expected += log_targets[-548:]

    result = to_sorted_pandas(
        baselines.recursive_ridge_forecast(spark, data_dir), "shop_id", "sales_date"
    )
    np.testing.assert_allclose(result[list(TARGETS)], np.expm1(expected), rtol=1e-9)


def test_model_inputs_exclude_target_leakage_columns(spark):
    sales_df = extend(
        make_df(spark, "daily_sales", "shop_id sales_date", (1, day(1))),
        refund_amount="1",
        weather="2",
    )
    for split in split_at_cutoff(sales_df).values():
        assert split.inputs.columns == ["shop_id", "sales_date", "weather"]
        assert split.targets.columns == ["shop_id", "sales_date", "revenue", "cogs"]


def test_ten_rows_yield_three_test_folds_of_two_rows(spark):
    folds_df = extend(
        project(spark.range(1, 11), row_no="id", usable_rows="10"),
        fold=DEFAULT_FOLDS.tested_in,
    )
    assert column(folds_df, "fold", "row_no") == [
        None,
        None,
        None,
        None,
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_day_sampling_is_deterministic_and_uniform(spark):
    days_df = project(
        spark.range(2000 * 10),
        shop_id="id DIV 10",
        sales_date="date_add(DATE '2022-01-01', int(id % 10))",
    )
    sample_df = sample_days(days_df, size=3)
    assert_same_rows(sample_df, sample_days(days_df.repartition(5), size=3))
    sample_pdf = to_sorted_pandas(sample_df, "shop_id", "sales_date")
    assert list(sample_pdf.sample_no) == [1, 2, 3] * 2000
    np.testing.assert_allclose(
        sample_pdf.sales_date.value_counts(), [600] * 10, rtol=0.12
    )


def test_explain_sample_is_capped_at_300_holdout_days(spark, awkward_dir):
    sample_pdf = baselines.explain_sample(spark, awkward_dir).toPandas()
    assert sample_pdf.groupby("shop_id").sales_date.nunique().to_dict() == {
        1: 300,
        2: 15,
        5: 11,
    }


def test_ensemble_weights_use_inverse_error_and_split_evenly_among_zero_error_models(
    spark,
):
    rows = [(1, "a", 0.1), (2, "a", 0.3), (3, "b", 0.0), (4, "b", 0.0), (5, "b", 0.2)]
    weighted_df = add_ensemble_weights(
        spark.createDataFrame(rows, "id int, target string, cv_log_rmse double"),
        ["target"],
    )
    assert column(weighted_df, "weight", "id") == pytest.approx(
        [0.75, 0.25, 0.5, 0.5, 0]
    )


def test_error_metrics(spark):
    rows = [(1, 1.0, 1.0), (1, 2.0, 2.0), (1, 3.0, 5.0), (2, 0.1, 0.1), (2, 0.1, 0.1)]
    metrics = sorted(
        compute_metrics(
            spark.createDataFrame(rows, "id int, actual double, predicted double"),
            ["id"],
        ).collect()
    )
    assert tuple(metrics[0]) == pytest.approx((1, 3, 2 / 3, (4 / 3) ** 0.5, -1))
    assert tuple(metrics[1]) == (2, 2, 0, 0, None)
