"""Array expressions."""

from __future__ import annotations

from collections.abc import Callable

_CHUNK_SIZE = 16


def array_tail(array_expr: str, count: int) -> str:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return (
        f"slice({array_expr}, greatest(size({array_expr}) - {count}, 0) + 1, {count})"
    )


def scan(array_expr: str, initial: str, step: Callable[[str, str], str]) -> str:
    """Compute a prefix scan of a non-empty array: ``initial``, then the result of ``step(state, item)`` per element.

    Each fold step copies the accumulated array. To limit copying, a first pass keeps only the state at the start of
    each small chunk, and a second pass scans each chunk independently from that state.
    """

    def append_next_state(states: str, elements: str) -> str:
        next_state = f"aggregate({elements}, element_at({states}, -1), (state, item) -> {step('state', 'item')})"
        return f"array_append({states}, {next_state})"

    chunks = f"transform(sequence(1, size({array_expr}), {_CHUNK_SIZE}), first -> slice({array_expr}, first, {_CHUNK_SIZE}))"
    boundary_states = f"aggregate({chunks}, array({initial}), (done, chunk) -> {append_next_state('done', 'chunk')})"
    chunk_states = f"aggregate(chunk, array(opening), (states, next) -> {append_next_state('states', 'array(next)')})"
    exclusive_scan = (
        f"IF(chunk IS NULL, array(opening), slice({chunk_states}, 1, size(chunk)))"
    )
    return f"flatten(zip_with({chunks}, {boundary_states}, (chunk, opening) -> {exclusive_scan}))"
