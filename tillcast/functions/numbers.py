"""Numeric expressions with the null handling that the features and models rely on."""

from __future__ import annotations


def indicator(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def clip_lower(value: str, lower_bound: int) -> str:
    """Clip a value to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return f"IF({value} < {lower_bound}, {lower_bound}, {value})"


def total(value: str) -> str:
    """Sum values, returning 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({value}), 0)"


def to_log(amount: str) -> str:
    """Apply the ``log1p`` transform used for model training. Negative amounts are clipped to 0."""
    return f"log1p({clip_lower(amount, 0)})"


def from_log(log_value: str) -> str:
    """Convert a log-scale prediction back to a non-negative amount."""
    return f"expm1({clip_lower(log_value, 0)})"


def round_to_cents(amount: str) -> str:
    """Round an amount to two decimal places using half-even rounding."""
    return f"rint(({amount}) * 100) / 100"


def round_for_comparison(value: str) -> str:
    """Round a double to 13 significant digits so that sums compare equal regardless of summation order."""
    return f"try_cast(format_string('%.12e', {value}) AS DOUBLE)"
