"""Test feature correlations against a pandas reference."""

import numpy as np
import pandas as pd
import pytest

from tests.support import to_sorted_pandas
from tillcast.features.matrix import TrainingMatrix, correlate_features
from tillcast.operators.series import PER_SHOP, ALL_SHOPS


@pytest.mark.parametrize(
    "series", [PER_SHOP, ALL_SHOPS], ids=["per_shop", "whole_group"]
)
def test_correlations_match_pandas_without_exploding_rows(spark, series):
    noise = pd.DataFrame(
        np.random.default_rng(2).normal(size=(60, 3)), columns=["a", "b", "log_revenue"]
    )
    input_pdf = noise.assign(
        flat=1.0,
        shop_id=[1, 2, 3] * 20,
        split_name=["train"] * 45 + ["validation"] * 15,
    )
    features = ["a", "b", "flat"]
    group_cols = [*series.keys, "split_name"]
    result = correlate_features(
        TrainingMatrix(spark.createDataFrame(input_pdf), tuple(features), series)
    )

    expected = (
        input_pdf.groupby(group_cols)[[*features, "log_revenue"]]
        .corr()
        .log_revenue.drop("log_revenue", level=-1)
    )
    np.testing.assert_allclose(
        to_sorted_pandas(result, *group_cols, "feature_name").correlation,
        expected,
        atol=1e-12,
    )
    assert "Generate" not in result._jdf.queryExecution().executedPlan().toString()
