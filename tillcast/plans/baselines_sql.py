"""DuckDB reference queries for the dataset splits and baseline forecasts."""

_SALES_HISTORY = "FROM daily_sales WHERE sales_date < DATE '2023-01-01'"

LEAK_GUARD_SPLIT = f"""
SELECT 'train' AS split_name, * {_SALES_HISTORY}
UNION ALL
SELECT 'validation', * {_SALES_HISTORY} AND sales_date >= DATE '2022-01-01'
"""

USABLE_DAYS = f"""
SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY sales_date) - 365 AS row_no,
       count(*) OVER (PARTITION BY shop_id) - 365 AS n, sales_date >= DATE '2021-07-01' AS in_holdout
{_SALES_HISTORY}
QUALIFY row_no > 0
"""

EXPANDING_FOLDS = f"""
SELECT shop_id, fold_no::INT AS fold_no,
       count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
       min(sales_date) FILTER (NOT is_test) AS train_start, max(sales_date) FILTER (NOT is_test) AS train_end,
       min(sales_date) FILTER (is_test) AS test_start, max(sales_date) FILTER (is_test) AS test_end
FROM (
    SELECT *, row_no > n - (4 - fold_no) * (n // 4) AS is_test
    FROM ({USABLE_DAYS}), range(1, 4) folds(fold_no)
    WHERE n >= 4 AND row_no <= n - (3 - fold_no) * (n // 4)
)
GROUP BY ALL
"""

TUNING_SPLIT = f"""
SELECT shop_id, sales_date, row_no,
       CASE WHEN in_holdout THEN 'holdout'
            WHEN 5 * row_no <= 4 * count(*) FILTER (NOT in_holdout) OVER (PARTITION BY shop_id) THEN 'fit'
            ELSE 'score' END AS split_name
FROM ({USABLE_DAYS})
"""


def _naive_predictions_sql(target_expr: str) -> str:
    """Build a query with one prediction per usable day, target and model, on the scale of ``target_expr``."""
    return f"""
    SELECT * EXCLUDE (predictions), unnest(['lag7', 'lag365', 'mean30']) AS model_name, unnest(predictions) AS predicted
    FROM (
        SELECT *, {target_expr} AS scaled, [
            lag({target_expr}, 7) OVER series,
            lag({target_expr}, 365) OVER series,
            avg({target_expr}) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
        ] AS predictions
        FROM (
            SELECT shop_id, sales_date, unnest(['revenue', 'cogs']) AS target, unnest([revenue, cogs]) AS actual
            {_SALES_HISTORY}
        )
        WINDOW series AS (PARTITION BY shop_id, target ORDER BY sales_date)
    ) JOIN ({USABLE_DAYS}) USING (shop_id, sales_date)
    """


_LOG_PREDICTIONS = f"FROM ({_naive_predictions_sql('ln(1 + greatest(actual, 0))')}) WHERE model_name <> 'lag365'"

BASELINE_ENSEMBLE_WEIGHTS = f"""
SELECT shop_id, target, model_name, cv_log_rmse,
       CASE WHEN bool_or(is_perfect) OVER models THEN is_perfect::INT / sum(is_perfect::INT) OVER models
            ELSE 1 / cv_log_rmse / sum(1 / cv_log_rmse) OVER models END AS weight
FROM (
    SELECT shop_id, target, model_name, avg(error) AS cv_log_rmse, avg(error) < 1e-12 AS is_perfect
    FROM (
        SELECT shop_id, target, model_name, (n - row_no) // (n // 4) AS fold,
               sqrt(avg(pow(predicted - scaled, 2))) AS error
        FROM ({_LOG_PREDICTIONS})
        WHERE row_no > n - 3 * (n // 4)
        GROUP BY ALL
    )
    GROUP BY ALL
)
WINDOW models AS (PARTITION BY shop_id, target)
"""

BASELINE_BLEND_HOLDOUT = f"""
SELECT *, exp(greatest(blended_log, 0)) - 1 AS predicted
FROM (
    SELECT shop_id, sales_date, target, actual, sum(weight * predicted) AS blended_log
    FROM ({_LOG_PREDICTIONS}) JOIN ({BASELINE_ENSEMBLE_WEIGHTS}) USING (shop_id, target, model_name)
    WHERE in_holdout
    GROUP BY ALL
)
"""

BASELINE_HOLDOUT_METRICS = f"""
SELECT shop_id, target, model_name, count(*) AS day_count, avg(abs(predicted - actual)) AS mae,
       sqrt(avg(pow(predicted - actual, 2))) AS rmse,
       CASE WHEN count(DISTINCT actual) > 1 THEN 1 - avg(pow(predicted - actual, 2)) / var_pop(actual) END AS r2
FROM ({_naive_predictions_sql('actual')})
WHERE in_holdout
GROUP BY shop_id, target, model_name
"""

RECURSIVE_BASELINE_FORECAST = f"""
WITH RECURSIVE steps AS (
    SELECT shop_id, target, 0 AS step, list(ln(1 + greatest(actual, 0)) ORDER BY sales_date DESC)[:365] AS newest_first
    FROM (
        SELECT shop_id, sales_date, unnest(['revenue', 'cogs']) AS target, unnest([revenue, cogs]) AS actual {_SALES_HISTORY}
    )
    GROUP BY ALL
    UNION ALL
    SELECT shop_id, target, step + 1,
           list_prepend(list_avg([list_avg(newest_first[:30]), newest_first[7], newest_first[365]]), newest_first[:364])
    FROM steps WHERE step < 548
)
SELECT shop_id, DATE '2022-12-31' + step AS sales_date,
       max(exp(newest_first[1]) - 1) FILTER (target = 'revenue') AS revenue,
       max(exp(newest_first[1]) - 1) FILTER (target = 'cogs') AS cogs
FROM steps WHERE step > 0
GROUP BY ALL
"""
