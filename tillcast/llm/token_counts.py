"""Incrementally maintain exact token counts for edited documents without re-encoding them in full.

Each document has a segment tree whose leaves are runs of pre-tokens and whose nodes store the character and token
counts of their subtrees. The character counts locate the leaves affected by an edit. Only those leaves, plus the
context that determines pre-token boundaries, are re-encoded, and the new counts are propagated to the root.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.llm.batches import (
    arrow_schema,
    counts_to_offsets,
    make_text_udf,
    text_slices,
)
from tillcast.llm.documents import KEY_EXPR, KEY_TYPE, TEXT_EXPR, keyed_texts
from tillcast.llm.edits import Edit, edited
from tillcast.llm.tokenizer import SPLIT_CONTEXT, PieceEncoder, SharedTokenizer
from tillcast.operators.columns import aggregate, extend, project

PRETOKENS_PER_LEAF = 32

_CHARS, _TOKENS = 0, 1
_TREE_TYPE = "array<bigint>"
_RECOUNT_SCHEMA = f"doc_id bigint, old_key {KEY_TYPE}, tree {_TREE_TYPE}, text string, n_edits bigint, n_chars_encoded bigint"


class TokenCountTree:
    """An array-backed complete binary tree. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    Each row of ``sums`` holds a node's character and token counts. Leaves may be empty.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums.reshape(-1, 2)
        self.first_leaf = len(self.sums) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenCountTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), np.int64)
        sums[width : width + len(leaves)] = leaves
        while width > 1:
            sums[width // 2 : width] = (
                sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(sums)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the leaf containing the character at or nearest to ``position``, with its start and end offsets."""
        position = min(max(position, 0), self.sums[1, _CHARS] - 1)
        node, start = 1, 0
        while node < self.first_leaf:
            node *= 2
            if position >= start + self.sums[node, _CHARS]:
                node, start = node + 1, start + int(self.sums[node, _CHARS])
        return node, start, start + int(self.sums[node, _CHARS])

    def put(self, start_node: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and recompute the sums of their ancestors."""
        low, high = start_node, start_node + len(leaves)
        self.sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[low:high] = (
                self.sums[2 * low : 2 * high : 2]
                + self.sums[2 * low + 1 : 2 * high : 2]
            )


@dataclass
class _EditRegion:
    """A range of consecutive leaves, the character range they cover, and the edits within it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit] = field(default_factory=list)


def _compute_prefix_sums(
    encoder: PieceEncoder, texts: pa.Array
) -> Iterator[np.ndarray]:
    """Yield each text's cumulative character and token counts at the start of every pre-token and at the end."""
    pieces = encoder.encode(texts)
    counts = (pc.utf8_length(pieces.strings), pieces.ids.value_lengths())
    sums = np.column_stack([counts_to_offsets(count.to_numpy()) for count in counts])
    return (
        sums[start : end + 1] for start, end in zip(pieces.offsets, pieces.offsets[1:])
    )


def _build_leaves(prefix_sums: np.ndarray, num_leaves: int | None = None) -> np.ndarray:
    """Split a text's pre-tokens evenly across ``num_leaves`` leaves, by default the fewest needed to hold them."""
    num_pretokens = len(prefix_sums) - 1
    num_leaves = num_leaves or max(-(-num_pretokens // PRETOKENS_PER_LEAF), 1)
    bounds = prefix_sums[np.arange(num_leaves + 1) * num_pretokens // num_leaves]
    return bounds[1:] - bounds[:-1]


def _normalize_edits(edits: Iterable[dict | None], text_length: int) -> list[Edit]:
    """Sort valid edits by start offset, clamping each to the text bounds and trimming overlap with earlier edits."""
    valid_edits = [
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    normalized, cursor = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["end"], start), text_length)
        normalized.append(Edit(start, cursor, edit["replacement"] or ""))
    return normalized


def _find_edit_regions(
    tree: TokenCountTree, edits: Sequence[Edit]
) -> list[_EditRegion]:
    """Return the leaf ranges to re-encode, padded so that no edit affects the pre-token boundaries at their ends."""
    regions: list[_EditRegion] = []
    for edit in edits:
        first_leaf, start, _ = tree.locate(edit.start - SPLIT_CONTEXT - 1)
        last_leaf, _, end = tree.locate(edit.end + SPLIT_CONTEXT - 1)
        if not regions or first_leaf > regions[-1].last:
            regions.append(_EditRegion(first_leaf, last_leaf, start, end))
        regions[-1].last, regions[-1].end = last_leaf, end
        regions[-1].edits.append(edit)
    return regions


def _update_tree(
    tree: TokenCountTree,
    regions: Sequence[_EditRegion],
    region_sums: Iterator[np.ndarray],
) -> TokenCountTree:
    """Write each region's new counts to its leaves, rebuilding the tree only if a region exceeds their capacity."""
    parts, next_leaf = [], tree.first_leaf
    for region, prefix_sums in zip(regions, region_sums):
        num_leaves = region.last - region.first + 1
        if len(prefix_sums) <= 2 * num_leaves * PRETOKENS_PER_LEAF:
            tree.put(region.first, _build_leaves(prefix_sums, num_leaves))
        else:
            parts += [tree.sums[next_leaf : region.first], _build_leaves(prefix_sums)]
            next_leaf = region.last + 1
    return (
        TokenCountTree.over(np.concatenate([*parts, tree.sums[next_leaf:]]))
        if parts
        else tree
    )


def _add_token_count(trees_df: DataFrame) -> DataFrame:
    return extend(trees_df, n_tokens=f"tree[{2 + _TOKENS}]")


def build_count_trees(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Build a token count tree for each row, returning ``doc_id``, ``key``, ``tree`` and ``n_tokens``.

    ``key`` identifies the exact text the tree was built from. No special tokens are added, so null or empty text has
    zero tokens.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        trees = [
            TokenCountTree.over(_build_leaves(prefix_sums)).sums.ravel()
            for prefix_sums in _compute_prefix_sums(tokenizer.encoder(), texts)
        ]
        return pa.array(trees, pa.list_(pa.int64()))

    return _add_token_count(
        keyed_texts(docs).select(
            "doc_id",
            "key",
            make_text_udf(build_trees, _TREE_TYPE)("text").alias("tree"),
        )
    )


def recount_tokens(
    trees_df: DataFrame, revisions_df: DataFrame, tokenizer: SharedTokenizer
) -> DataFrame:
    """Apply edits and return every tree with ``n_edits``, ``n_chars_encoded`` and ``n_tokens_before``.

    A revision has a ``doc_id``, the ``text`` the tree represents, and ``edits``: a list of ``start``, ``end`` and
    ``replacement``, with offsets into that text. Edited rows get their new ``text`` and ``key``, so further revisions
    can be applied to the result. ``text`` is null for unedited rows.

    Out-of-range offsets are clamped to the text bounds. If two edits overlap, the one that starts first takes
    precedence. Edits with a null offset are skipped, and a null replacement is a deletion. Revisions with no matching
    tree are ignored. If a text has multiple revisions, the one whose edits sort last is applied.
    """
    schema = arrow_schema(_RECOUNT_SCHEMA)

    def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch["text"].to_pylist()
            edits = [
                _normalize_edits(raw_edits, len(text))
                for raw_edits, text in zip(batch["edits"].to_pylist(), texts)
            ]
            old_trees = [
                TokenCountTree(sums.values.to_numpy().copy()) for sums in batch["tree"]
            ]
            regions = list(map(_find_edit_regions, old_trees, edits))
            region_texts = [
                [
                    edited(text, region.edits, region.start, region.end)
                    for region in doc_regions
                ]
                for text, doc_regions in zip(texts, regions)
            ]
            region_sums = _compute_prefix_sums(
                tokenizer.encoder(),
                pa.array(region_texts, pa.list_(pa.string())).flatten(),
            )
            columns = {
                "doc_id": batch["doc_id"],
                "old_key": batch["key"],
                "tree": [
                    _update_tree(tree, doc_regions, region_sums).sums.ravel()
                    for tree, doc_regions in zip(old_trees, regions)
                ],
                "text": list(map(edited, texts, edits)),
                "n_edits": list(map(len, edits)),
                "n_chars_encoded": [
                    sum(map(len, doc_region_texts)) for doc_region_texts in region_texts
                ],
            }
            yield pa.record_batch(columns, schema)

    edits_df = project(
        revisions_df.filter("size(edits) > 0"), ["edits"], key=KEY_EXPR, text=TEXT_EXPR
    )
    deduped_edits_df = aggregate(
        edits_df, ["key"], text="first(text)", edits="max(edits)"
    )
    matched_df = (
        trees_df.select("doc_id", "key", "tree")
        .join(deduped_edits_df, "key")
        .dropDuplicates(["key"])
    )
    update_expr = f"struct({KEY_EXPR} AS key, tree, text, n_edits, n_chars_encoded)"
    updates_df = project(
        matched_df.mapInArrow(apply_edits, _RECOUNT_SCHEMA),
        key="old_key",
        new=update_expr,
    )
    return _add_token_count(
        project(
            trees_df.select("doc_id", "key", "tree", "n_tokens").join(
                updates_df, "key", "left"
            ),
            ["doc_id"],
            key="coalesce(new.key, key)",
            tree="coalesce(new.tree, tree)",
            text="new.text",
            n_edits="coalesce(new.n_edits, 0)",
            n_chars_encoded="coalesce(new.n_chars_encoded, 0)",
            n_tokens_before="n_tokens",
        )
    )
