"""Daily features for active promotions. Promotions are scheduled in advance, so these features need no lag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.functions.dates import explode_date_range
from tillcast.functions.numbers import clip_lower, indicator, total
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.intervals import split_intervals_by_month
from tillcast.operators.series import PER_SHOP, SeriesSpec
from tillcast.operators.signals import FeatureSource

# A fixed discount is expressed as a fraction of the minimum order value. The rate is not capped.
EFFECTIVE_RATE = f"discount_value / IF(promo_type = 'percentage', 100, {clip_lower('min_order_value', 1)})"

# Feature name -> (expression for a single promotion, aggregate function that merges values or partial results).
_PARTIAL_AGGREGATES = {
    "promo_n_active": ("1L", "sum"),
    "promo_max_eff_rate": (EFFECTIVE_RATE, "max"),
    "promo_sum_eff_rate": (EFFECTIVE_RATE, "sum"),
    "promo_any_stackable": (indicator("stackable_flag != 0"), "max"),
    "promo_min_order_val": ("min_order_value", "min"),
    "promo_has_percentage": (indicator("promo_type = 'percentage'"), "max"),
    "promo_has_fixed": (indicator("promo_type = 'fixed'"), "max"),
}

PROMOTION_FEATURES = (
    "promo_n_active",
    "promo_max_eff_rate",
    "promo_sum_eff_rate",
    "promo_any_stackable",
    "promo_min_order_val",
    "promo_channel_count",
    "promo_has_percentage",
    "promo_has_fixed",
)


def add_effective_rate(promotions: DataFrame) -> DataFrame:
    """Add an ``effective_rate`` column that normalizes percentage and fixed discounts to the same scale."""
    return extend(promotions, effective_rate=EFFECTIVE_RATE)


def active_promotions(
    promotions: DataFrame, days: DataFrame, series: SeriesSpec = PER_SHOP
) -> DataFrame:
    """Return one row per series and day with an active promotion, limited to the date range of ``days``.

    Promotions are split at month boundaries and pre-aggregated by interval before being exploded into days. A month
    has fewer than 500 distinct intervals, which bounds the exploded row count for shops with many promotions.
    """
    merge_exprs = {
        name: f"{agg_func}({name})"
        for name, (_, agg_func) in _PARTIAL_AGGREGATES.items()
    }
    promotion_values = project(
        promotions,
        [*series.keys, "promo_channel", "start_date", "end_date"],
        **{name: expr for name, (expr, _) in _PARTIAL_AGGREGATES.items()},
    )
    intervals = split_intervals_by_month(
        promotion_values, "start_date", "end_date", within=days.select(series.date)
    )
    by_interval = aggregate(
        intervals,
        [*series.keys, "promo_channel", "start_date", "end_date"],
        **merge_exprs,
    )
    daily = extend(
        by_interval, **{series.date: explode_date_range("start_date", "end_date")}
    )
    by_channel = aggregate(daily, [*series.grain, "promo_channel"], **merge_exprs)
    final_exprs = merge_exprs | {
        "promo_sum_eff_rate": total("promo_sum_eff_rate"),
        "promo_channel_count": "count(promo_channel)",
    }
    return aggregate(
        by_channel,
        series.grain,
        **{name: final_exprs[name] for name in PROMOTION_FEATURES},
    )


def promotion_signal(
    promotions: DataFrame, days: DataFrame, series: SeriesSpec = PER_SHOP
) -> FeatureSource:
    """Build the promotion feature source for ``days``. All features are 0 on days with no active promotion.

    The maximum rate and minimum order value stay null if they are null for every active promotion.
    """
    fills = {
        name: f"IF(promo_n_active IS NULL, 0, {name})" for name in PROMOTION_FEATURES
    }
    return FeatureSource(active_promotions(promotions, days, series), fills=fills)
