"""Shared defaults for the feature, training and forecasting jobs, and JSON serialization of settings."""

from __future__ import annotations

from dataclasses import dataclass, is_dataclass
from datetime import date
from typing import Any, get_args, get_type_hints

TARGETS = ("revenue", "cogs")
SEED = 42

# The first year of rows in each series is only used to populate the yearly lags and is excluded from training.
WARMUP_ROWS = 365


@dataclass(frozen=True)
class Periods:
    """Date boundaries for the history, holdout and forecast periods.

    History covers all dates before ``cutoff``. The holdout is the subset of history reserved for evaluation and has
    the same length as the forecast horizon, which runs from ``cutoff`` to ``forecast_end``. End dates are inclusive.
    """

    holdout_start: date = date(2021, 7, 1)
    holdout_end: date = date(2022, 12, 31)
    cutoff: date = date(2023, 1, 1)
    forecast_end: date = date(2024, 7, 1)


PERIODS = Periods()


def to_document(settings: Any) -> Any:
    """Recursively convert settings to JSON-serializable types."""
    if is_dataclass(settings):
        return {name: to_document(value) for name, value in vars(settings).items()}
    if isinstance(settings, tuple):
        return list(map(to_document, settings))
    return settings.isoformat() if isinstance(settings, date) else settings


def deserialize_settings(settings_type: Any, document: Any) -> Any:
    """Deserialize the output of ``to_document`` into an instance of ``settings_type``."""
    if is_dataclass(settings_type):
        return settings_type(
            **{
                name: deserialize_settings(hint, document[name])
                for name, hint in get_type_hints(settings_type).items()
            }
        )
    if isinstance(document, list):
        return tuple(
            deserialize_settings(get_args(settings_type)[0], item) for item in document
        )
    return date.fromisoformat(document) if settings_type is date else document
