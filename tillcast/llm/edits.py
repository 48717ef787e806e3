"""Represent and apply text edits."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa

EDITS_TYPE = (
    "array<struct<start: bigint, end: bigint, replacement: string, kind: string>>"
)
EDITS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "replacement": pa.string(),
            "kind": pa.string(),
        }
    )
)


class Edit(NamedTuple):
    """A ``replacement`` for the code points in ``[start, end)``. ``kind`` records the reason for the edit."""

    start: int
    end: int
    replacement: str
    kind: str | None = None


def edited(
    text: str, edits: Iterable[Edit], start: int = 0, end: int | None = None
) -> str:
    """Return ``text[start:end]`` with the edits applied. Edits must be sorted and must not overlap."""
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])
