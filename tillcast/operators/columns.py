"""Projections and aggregations defined as ``name: SQL expression`` mappings.

The feature table has several hundred expressions. As a SQL string, each takes a single JVM call; composing them from
Column operators would take seconds before any job starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillcast.functions.literals import quoted

Expressions = Mapping[str, str]


def _alias_expressions(expressions: Expressions) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return (
        df.withColumns({name: expr(sql) for name, sql in columns.items()})
        if columns
        else df
    )


def project(
    df: DataFrame, keep_cols: Iterable[str] = (), /, **columns: str
) -> DataFrame:
    """Select ``keep_cols``, followed by the computed columns."""
    return df.selectExpr(*map(quoted, keep_cols), *_alias_expressions(columns))


def aggregate(
    df: DataFrame, group_cols: Sequence[str] = (), /, **measures: str
) -> DataFrame:
    """Group by ``group_cols`` and compute the measures. Without grouping columns, return a single row."""
    return df.groupBy(*(expr(quoted(name)) for name in group_cols)).agg(
        *map(expr, _alias_expressions(measures))
    )


def fan_out(
    df: DataFrame, keep_cols: Iterable[str], variants: Iterable[Expressions]
) -> DataFrame:
    """Explode each row into one row per variant. All variants must define the same output columns."""
    structs_sql = ", ".join(
        f"struct({', '.join(_alias_expressions(variant))})" for variant in variants
    )
    return df.selectExpr(*map(quoted, keep_cols), f"inline(array({structs_sql}))")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    null_exprs = {name: "NULL" for df in dfs for name in df.columns}
    aligned_dfs = (
        project(df, **null_exprs | {name: quoted(name) for name in df.columns})
        for df in dfs
    )
    return reduce(lambda acc, df: acc.union(df), aligned_dfs)
