"""Sorted string runs with longest common prefix (LCP) lengths, so no prefix is shuffled or compared twice.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Each item in a run is an
``(lcp, string, payload)`` tuple, where ``lcp`` is the length of the prefix shared with the previous string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import zstandard

Item = tuple[int, bytes, bytes]

_END_OF_RUN: Item = (-1, b"", b"")
_LENGTH_DTYPE = np.dtype("<u4")


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings whose first ``known`` bytes are already known to match."""
    end = min(len(first), len(second))
    if known == end or first[known] != second[known]:
        return known
    # Most strings differ within a few bytes. XOR them as integers: the highest set bit locates the first mismatch.
    for stop in (min(known + 24, end), end):
        difference = int.from_bytes(first[known:stop]) ^ int.from_bytes(
            second[known:stop]
        )
        if difference:
            return stop - (difference.bit_length() + 7) // 8
        known = stop
    return end


def build_sorted_run(pairs: Iterable[tuple[bytes, bytes]]) -> Iterator[Item]:
    """Sort ``(string, payload)`` pairs into a run."""
    previous = b""
    for string, payload in sorted(pairs):
        yield common_prefix(previous, string), string, payload
        previous = string


def encode_block(items: Sequence[Item]) -> bytes:
    """Front-code and compress a non-empty slice of a run. Strings after the first omit their shared prefix."""
    lcps, strings, payloads = zip((0, *items[0][1:]), *items[1:])
    tails = [string[lcp:] for lcp, string in zip(lcps, strings)]
    lengths = np.array(
        [len(items), *lcps, *map(len, tails), *map(len, payloads)], _LENGTH_DTYPE
    )
    return zstandard.compress(
        b"".join([lengths.tobytes(), *chain.from_iterable(zip(tails, payloads))])
    )


def decode_block(block: bytes) -> Iterator[Item]:
    data = zstandard.decompress(block)
    num_items = int.from_bytes(data[: _LENGTH_DTYPE.itemsize], "little")
    lengths = np.frombuffer(data, _LENGTH_DTYPE, 1 + 3 * num_items)
    offset, string = lengths.nbytes, b""
    for lcp, tail_len, payload_len in zip(*lengths[1:].reshape(3, num_items).tolist()):
        payload_start = offset + tail_len
        string = string[:lcp] + data[offset:payload_start]
        offset = payload_start + payload_len
        yield lcp, string, data[payload_start:offset]


def merge(runs: Sequence[Iterator[Item]]) -> Iterator[Item]:
    """Merge sorted runs with an LCP-aware loser tree, where each node stores the LCP of its loser and winner.

    Every candidate on the previous winner's path has a known LCP with that winner. The candidate with the longer LCP
    sorts first, so no string comparison is needed. Bytes after the prefix are only compared when the LCPs are equal.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, _END_OF_RUN) for run in runs] + [_END_OF_RUN] * (
        num_leaves - len(runs)
    )
    losers: list[int | None] = [None] * num_leaves
    loser_lcps = [0] * num_leaves

    def sift_up(run_idx: int) -> tuple[int, int]:
        """Propagate a run's head towards the root. During initialization, stop at the first empty node."""
        lcp = heads[run_idx][0]
        node = (num_leaves + run_idx) >> 1
        while node:
            other_idx = losers[node]
            other_lcp = loser_lcps[node]
            if other_idx is None:
                losers[node], loser_lcps[node] = run_idx, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run_idx, lcp = (
                    run_idx,
                    lcp,
                    other_idx,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                string = heads[run_idx][1]
                other_string = heads[other_idx][1]
                loser_lcps[node] = pair_lcp = common_prefix(string, other_string, lcp)
                if (
                    other_string[pair_lcp : pair_lcp + 1]
                    < string[pair_lcp : pair_lcp + 1]
                ):
                    losers[node], run_idx = run_idx, other_idx
            node >>= 1
        return run_idx, lcp

    for leaf in range(num_leaves):
        winner, lcp = sift_up(leaf)
    while lcp >= 0:
        _, string, payload = heads[winner]
        yield lcp, string, payload
        heads[winner] = next(runs[winner], _END_OF_RUN)
        winner, lcp = sift_up(winner)
