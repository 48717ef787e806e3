"""Date expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from tillcast.functions.literals import literal
from tillcast.functions.numbers import clip_lower


def days_elapsed(start: str, end: str) -> str:
    """Return the number of days from ``start`` to ``end``: 0 if ``end`` is earlier, null if either is null."""
    return clip_lower(f"datediff({end}, {start})", 0)


def next_on_or_after(date_expr: str, candidates: Iterable[date]) -> str:
    """Return the earliest date in a small set of ``candidates`` on or after ``date_expr``, or null if there is none."""
    branches = " ".join(
        f"WHEN {date_expr} <= {literal(candidate)} THEN {literal(candidate)}"
        for candidate in sorted(candidates)
    )
    return f"CASE {branches} END" if branches else "CAST(NULL AS DATE)"


def explode_date_range(start: str, end: str) -> str:
    """Explode an inclusive date range into one row per day. Reversed or null bounds produce no rows."""
    return f"explode(IF({start} <= {end}, sequence({start}, {end}), NULL))"
