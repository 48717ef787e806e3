"""Chronological data splits. Positions are row numbers within a series, not calendar days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillcast.functions.literals import literal
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.series import PER_SHOP, SeriesSpec
from tillcast.settings import PERIODS, SEED, TARGETS, WARMUP_ROWS, Periods

TRAIN, VALIDATION = "train", "validation"
IS_TRAIN = f"split_name = '{TRAIN}'"
IS_VALIDATION = f"split_name = '{VALIDATION}'"

# These columns are only known after a sale, so using them as features would cause target leakage.
LEAKY_COLUMNS = (
    "return_date",
    "return_reason",
    "refund_amount",
    "ship_date",
    "delivery_date",
    "order_status",
)

LAST_YEAR_START = date(2022, 1, 1)

FOLD_COUNT = 3
EXPLAIN_SAMPLE_ROWS = 300


@dataclass(frozen=True)
class HoldoutSplit:
    """The model inputs and targets for the same rows, both at the series' grain."""

    inputs: DataFrame
    targets: DataFrame


def split_at_cutoff(
    sales: DataFrame,
    cutoff: date = PERIODS.cutoff,
    validation_start: date = LAST_YEAR_START,
    series: SeriesSpec = PER_SHOP,
) -> dict[str, HoldoutSplit]:
    """Split sales into ``train``, all days before the cutoff, and ``validation``, those from ``validation_start`` on.

    The validation days are also training days, so this measures in-sample fit, not forecast accuracy. Use
    ``add_holdout_split`` for disjoint splits.
    """
    history = sales.filter(f"{series.date} < {literal(cutoff)}")
    splits = {
        TRAIN: history,
        VALIDATION: history.filter(f"{series.date} >= {literal(validation_start)}"),
    }
    return {
        name: HoldoutSplit(
            df.drop(*LEAKY_COLUMNS, *TARGETS), project(df, [*series.grain, *TARGETS])
        )
        for name, df in splits.items()
    }


def drop_warmup(
    df: DataFrame, series: SeriesSpec = PER_SHOP, warmup_rows: int = WARMUP_ROWS
) -> DataFrame:
    """Drop each series' warm-up rows, which have no yearly lag, and return the remaining usable rows."""
    return (
        extend(df, _position=series.row_number)
        .filter(f"_position > {warmup_rows}")
        .drop("_position")
    )


def add_holdout_split(
    df: DataFrame, series: SeriesSpec = PER_SHOP, periods: Periods = PERIODS
) -> DataFrame:
    """Add ``split_name``: ``validation`` in the holdout period and ``train`` otherwise."""
    in_holdout = f"{series.date} BETWEEN {literal(periods.holdout_start)} AND {literal(periods.holdout_end)}"
    return extend(df, split_name=f"IF({in_holdout}, '{VALIDATION}', '{TRAIN}')")


def add_row_numbers(df: DataFrame, series: SeriesSpec = PER_SHOP) -> DataFrame:
    """Number each series' rows from 1 (``row_no`` of ``usable_rows``) and its training rows (``train_no`` of ``train_rows``)."""
    return extend(
        df,
        row_no=f"CAST({series.row_number} AS BIGINT)",
        usable_rows=f"count(*) {series.whole}",
        train_no=f"count_if({IS_TRAIN}) {series.so_far}",
        train_rows=f"count_if({IS_TRAIN}) {series.whole}",
    )


def select_usable_days(
    sales: DataFrame, series: SeriesSpec = PER_SHOP, periods: Periods = PERIODS
) -> DataFrame:
    """Return the days after warm-up and before the cutoff, with their holdout split and row numbers."""
    history = sales.filter(f"{series.date} < {literal(periods.cutoff)}")
    return add_row_numbers(
        add_holdout_split(drop_warmup(history, series), series, periods), series
    )


# Tuning fits on the first 80% of the training rows and evaluates on the rest. Requires the ``add_row_numbers`` columns.
_FIT_ROW_COUNT_SQL = "4 * train_rows DIV 5"
TUNING_SPLIT_SQL = f"IF({IS_VALIDATION}, 'holdout', IF(train_no <= {_FIT_ROW_COUNT_SQL}, 'fit', 'score'))"
IS_TUNING_ROW = f"{IS_TRAIN} AND {_FIT_ROW_COUNT_SQL} > 0"
IS_EVAL_ROW = f"{TUNING_SPLIT_SQL} = 'score'"


@dataclass(frozen=True)
class ExpandingFolds:
    """Expanding-window cross-validation folds, as SQL conditions over the columns from ``add_row_numbers``.

    The end of each series is split into ``count`` test ranges of ``usable_rows DIV (count + 1)`` rows, and each fold
    trains on all rows before its range. Folds are numbered from 1; ``fold`` is a fold number or a column containing one.
    """

    count: int = FOLD_COUNT

    @property
    def numbers(self) -> range:
        return range(1, self.count + 1)

    @property
    def test_rows(self) -> str:
        return f"(usable_rows DIV {self.count + 1})"

    @property
    def apply(self) -> str:
        """SQL condition that the series is long enough for every fold to have a test row."""
        return f"{self.test_rows} > 0"

    @property
    def is_modelled(self) -> str:
        """SQL condition that the series' training rows alone are enough to populate every fold."""
        return f"train_rows > {self.count}"

    @property
    def tested_in(self) -> str:
        """SQL expression for the fold whose test range contains the row, or null if there is none."""
        return (
            "CASE "
            + " ".join(f"WHEN {self.tests(fold)} THEN {fold}" for fold in self.numbers)
            + " END"
        )

    def _train_size(self, fold: int | str) -> str:
        return f"(usable_rows - ({self.count + 1} - {fold}) * {self.test_rows})"

    def trains(self, fold: int | str) -> str:
        return f"({self.apply} AND row_no <= {self._train_size(fold)})"

    def tests(self, fold: int | str) -> str:
        return f"(row_no - {self._train_size(fold)} BETWEEN 1 AND {self.test_rows})"

    def each(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per fold that uses it, adding ``fold_no`` and ``is_test``."""
        exploded_df = extend(df, fold_no=f"explode(sequence(1, {self.count}))")
        return extend(exploded_df, is_test=self.tests("fold_no")).filter(
            f"is_test OR {self.trains('fold_no')}"
        )


DEFAULT_FOLDS = ExpandingFolds()


def describe_folds(
    usable_df: DataFrame,
    series: SeriesSpec = PER_SHOP,
    folds: ExpandingFolds = DEFAULT_FOLDS,
) -> DataFrame:
    """Return the row count and date range of each fold's train and test sets."""
    train_date = f"IF(is_test, NULL, {series.date})"
    test_date = f"IF(is_test, {series.date}, NULL)"
    return aggregate(
        folds.each(usable_df),
        [*series.keys, "fold_no"],
        train_rows=f"count({train_date})",
        test_rows=f"count({test_date})",
        train_start=f"min({train_date})",
        train_end=f"max({train_date})",
        test_start=f"min({test_date})",
        test_end=f"max({test_date})",
    )


def sample_days(
    df: DataFrame,
    series: SeriesSpec = PER_SHOP,
    size: int = EXPLAIN_SAMPLE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``size`` rows per series without replacement, numbered in date order as ``sample_no``.

    Rows are ranked by a hash of the seed and the row key, so the sample does not depend on input partitioning or order.
    """
    hashed_df = extend(
        df, _lot=f"struct(xxhash64({seed}, {', '.join(series.grain)}), {series.date})"
    )
    sampled_df = extend(
        hashed_df, _place=SeriesSpec(series.keys, "_lot").row_number
    ).filter(f"_place <= {size}")
    return project(sampled_df, df.columns, sample_no=series.row_number)
