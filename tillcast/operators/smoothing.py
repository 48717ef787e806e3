"""Exponentially weighted means (EWM) over the full history of a series.

A window function cannot reference its own previous result, so each series is collected into an array and folded in
date order. The array size is bounded by the number of calendar days. This runs entirely in the JVM and does not
truncate the history.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillcast.functions.arrays import scan
from tillcast.functions.literals import literal, quoted, struct_of
from tillcast.operators.columns import aggregate, project
from tillcast.operators.series import SeriesSpec

# EWM state: the current mean (level) and the number of null rows since the last non-null value (age).
INITIAL_EWM_STATE = "named_struct('level', CAST(NULL AS DOUBLE), 'age', 0)"


@dataclass(frozen=True)
class EwmSpec:
    """An exponentially weighted mean of the expression ``value``, with initial state ``start``.

    The mean ``e`` is initialized to the first value. With ``a = 2 / (span + 1)``, each later value ``x`` updates it to
    ``(w * e + a * x) / (w + a)``, where ``w`` is ``1 - a`` raised to the number of rows since the last non-null value.
    A null leaves the mean unchanged but decays its weight.
    """

    value: str
    span: int
    start: str = INITIAL_EWM_STATE

    @property
    def alpha(self) -> float:
        return 2 / (self.span + 1)

    def step(self, state: str, x: str) -> str:
        """Return the SQL expression that updates ``state`` with the value ``x``."""
        decay = f"pow({literal(1 - self.alpha)}, {state}.age + 1)"
        prior_weight = f"IF({state}.age = 0, {literal(1 - self.alpha)}, {decay} / ({decay} + {literal(self.alpha)}))"
        level = f"coalesce({x} + ({state}.level - {x}) * {prior_weight}, {x}, {state}.level)"
        return f"named_struct('level', {level}, 'age', IF({x} IS NULL, {state}.age + 1, 0))"

    def state_after(self, values: str) -> str:
        """Return the SQL expression that folds an array of values into the initial state."""
        return f"aggregate({values}, {self.start}, (state, x) -> {self.step('state', 'x')})"


def add_lagged_ewm(
    df: DataFrame, series: SeriesSpec, specs: Mapping[str, EwmSpec]
) -> DataFrame:
    """Add one column per EWM spec, lagged by one row so that the current value does not leak into it.

    An existing column with the same name, which may hold the initial state, is replaced.
    """
    passthrough_cols = [name for name in df.columns if name not in specs]

    def build_struct(build_expr) -> str:
        return (
            "struct("
            + ", ".join(
                f"{build_expr(name, spec)} AS {name}" for name, spec in specs.items()
            )
            + ")"
        )

    def update_states(states: str, item: str) -> str:
        return build_struct(
            lambda name, spec: spec.step(f"{states}.{name}", f"{item}.{name}")
        )

    values_struct = build_struct(lambda _, spec: f"CAST({spec.value} AS DOUBLE)")
    row_struct = f"struct({series.date}, {values_struct} AS values, {struct_of(passthrough_cols)} AS kept)"
    collected_df = aggregate(
        df,
        series.keys,
        _rows=f"sort_array(collect_list({row_struct}))",
        _start=f"first({build_struct(lambda _, spec: spec.start)})",
    ).filter("size(_rows) > 0")
    lagged_states = (
        f"slice({scan('_values', '_start', update_states)}, 1, size(_values))"
    )
    exploded_df = project(
        collected_df,
        ["_start", *series.keys],
        _kept="_rows.kept",
        _values="_rows.values",
    ).selectExpr(
        *series.keys, f"inline(arrays_zip(_kept, {lagged_states})) AS (_row, _states)"
    )
    # Select the grouping keys rather than their copies in the row struct, so Spark preserves the output partitioning.
    passthrough_exprs = {
        name: name if name in series.keys else f"_row.{quoted(name)}"
        for name in passthrough_cols
    }
    return project(
        exploded_df,
        **passthrough_exprs,
        **{name: f"_states.{name}.level" for name in specs},
    )
