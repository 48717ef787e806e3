"""Work on the Arrow batches of a task in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Arrays per word or byte take about twenty times the size of the text, so this keeps a worker near 100 MB.
SLICE_BYTES = 3 << 20


def slice_bounds(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into consecutive runs that exceed ``limit`` by less than their last row."""
    firsts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(sizes)])


def text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes in their ``text`` column, which must have no nulls."""
    for batch in batches:
        for rows in slice_bounds(byte_lengths(batch["text"]), limit):
            yield batch[rows]


def make_text_udf(
    compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that applies ``compute`` to slices of one or more text columns, with nulls made empty."""

    def apply(*columns: pa.Array) -> pa.Array:
        columns = [column.fill_null("").cast(pa.string()) for column in columns]
        runs = slice_bounds(sum(map(byte_lengths, columns)))
        return pa.concat_arrays(
            [compute(*(column[rows] for column in columns)) for rows in runs]
        )

    # Otherwise the optimizer may evaluate it once for a filter and again for the result.
    return arrow_udf(apply, returns).asNondeterministic()


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of columns given as DDL. It takes a session, so call it outside the tasks."""
    return to_arrow_schema(StructType.fromDDL(columns))


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of null-free strings end to end, without a copy, and the offsets of the strings in them."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
