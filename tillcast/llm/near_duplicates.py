"""Group and remove near-duplicate documents by the Jaccard similarity of their shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. An LSH forest finds each node's nearest neighbours. The top candidates are verified on their full sets, and the
   confirmed edges form connected components. This takes linear time and resolves nearly every region of the forest.
3. Regions that still span several components are resolved exactly, so limiting the candidates loses no edges. Nodes
   with too many unique shingles to match anything are pruned, which eliminates documents that only share boilerplate.
   The rest are compared in blocks of bounded size, skipping pairs within the region's largest component.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillcast.llm.batches import (
    byte_lengths,
    slice_bounds,
    to_struct_array,
    make_text_udf,
    text_slices,
)
from tillcast.llm.components import connected_components, relabel
from tillcast.llm.documents import (
    KEY_TYPE,
    MAX_DOC_ID,
    keyed_rows,
    keyed_texts,
    unpack_rows,
)
from tillcast.llm.key_filter import split_by_bloom_filter
from tillcast.llm.lsh_forest import PATHS_TYPE, LSHForest
from tillcast.llm.shingles import intersection_sizes, shingle_sets
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.joins import join_dimension
from tillcast.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``first_candidates`` is the number of candidates verified per node in the first pass. ``block_shingles`` is the
    approximate block size, in shingles, for unresolved regions. Neither affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    forest: LSHForest = LSHForest()
    first_candidates: int = 4
    block_shingles: int = 1 << 17

    @property
    def node_cost(self) -> str:
        """SQL expression for a node's cost in a block. The constant caps blocks of short texts at about 500 nodes."""
        return f"n_shingles + {self.block_shingles // 512}"


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``n_shingles``, 128-bit shingle set ``digest`` and LSH ``paths``."""

    def compute_batch_signatures(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, config.shingle_words)
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            paths=config.forest.paths(sets),
        )

    signature_col = make_text_udf(
        compute_batch_signatures,
        f"n_shingles bigint, digest binary, paths {PATHS_TYPE}",
    )("text")
    return (
        keyed_texts(docs)
        .withColumn("set", signature_col)
        .select("doc_id", "key", "set.*")
    )


def _local_component_roots(
    sets: Sequence[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Return, for each set, the smallest index in its connected component of the similarity graph."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = intersection_sizes(sets)
    is_match = 100 * intersections >= threshold_percent * (
        sizes[:, None] + sizes - intersections
    )
    roots = np.arange(len(sets))
    while True:
        new_roots = np.minimum(roots, np.where(is_match, roots, len(sets)).min(axis=1))
        if (new_roots == roots).all():
            return roots
        roots = new_roots[new_roots]


def _verify_candidates(
    members_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each bounded ``group`` and return edges between connected nodes' labels."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in (batch["members"] for batch in batches):
            offsets = groups.offsets.to_numpy()[:-1]
            for chunk in slice_bounds(
                np.add.reduceat(byte_lengths(groups.values.field("text")), offsets)
            ):
                labels, texts = groups[chunk].flatten().flatten()
                sets, starts = (
                    shingle_sets(texts, config.shingle_words),
                    offsets[chunk] - offsets[chunk.start],
                )
                ends = [*starts[1:], len(sets)]
                roots = [
                    start + _local_component_roots(sets[start:end], config.percent)
                    for start, end in zip(starts, ends)
                ]
                yield pa.record_batch(
                    {"node": labels, "other": labels.take(np.concatenate(roots))}
                )

    # Force a sort-merge join: Spark could broadcast either side, as its size estimates account for neither the groups
    # nor how well duplicates compress.
    with_text_df = members_df.join(texts_df.hint("merge"), "node")
    grouped_df = aggregate(
        with_text_df, ["group"], members="collect_list(struct(label, text))"
    )
    return grouped_df.select("members").mapInArrow(
        find_edges, f"node {KEY_TYPE}, other {KEY_TYPE}"
    )


def _top_candidate_pairs(
    neighbourhoods_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each node with its top candidates by shared prefix length summed over all trees, as groups of two."""
    candidates_df = aggregate(
        neighbourhoods_df.selectExpr("node", "inline(near)"),
        ["node", "other"],
        depth="sum(depth)",
    )
    ranked_df = extend(
        candidates_df,
        rank="row_number() OVER (PARTITION BY node ORDER BY depth DESC, xxhash64(node, other))",
    )
    pairs_df = project(
        ranked_df.filter(f"rank <= {config.first_candidates}"),
        group="sort_array(array(node, other))",
    )
    return extend(
        pairs_df.distinct().selectExpr("group", "explode(group) AS node"), label="node"
    )


def _filter_unresolved_regions(members_df: DataFrame) -> DataFrame:
    """Keep the members of regions that contain more than one component."""
    regions_df = aggregate(
        members_df, ["region"], is_mixed="min(xxhash64(label)) < max(xxhash64(label))"
    )
    return join_dimension(
        members_df,
        materialize(regions_df.filter("is_mixed").select("region"), "regions"),
        ["region"],
        "inner",
    )


def _filter_linkable_nodes(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep nodes that share enough shingles with all other nodes combined to possibly match one of them."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            shingles = pa.array(
                [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    shingles_df = texts_df.mapInArrow(
        extract_shingles, f"node {KEY_TYPE}, shingles array<bigint>"
    )
    exploded_df = shingles_df.selectExpr("node.*", "explode(shingles) AS shingle")
    frequencies_df = aggregate(
        exploded_df,
        ["shingle"],
        holders="count(*)",
        id="min(id)",
        variant="min(variant)",
    )
    unique_counts_df = aggregate(
        project(frequencies_df.filter("holders = 1"), node="struct(id, variant)"),
        ["node"],
        n_own="count(*)",
    )
    counts_df = texts_df.select("node", "n_shingles").join(
        unique_counts_df, "node", "left"
    )
    return counts_df.filter(
        f"100 * (n_shingles - coalesce(n_own, 0)) >= {config.percent} * n_shingles"
    ).drop("n_own")


def _block_pairs(members_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build two-block groups that cover every node pair in a region, except pairs within its largest component.

    Nodes outside that component fill the first ``strays`` of the region's ``blocks``. Different trees often produce
    regions with identical nodes, so those regions are deduplicated.
    """
    costs_df = aggregate(
        members_df,
        ["region", "label"],
        cost=f"sum({config.node_cost})",
        nodes="bit_xor(xxhash64(node))",
    )
    minority_blocks_expr = f"ceil((sum(cost) - max(cost)) / {config.block_shingles})"
    regions_df = aggregate(
        costs_df,
        ["region"],
        nodes="bit_xor(nodes)",
        main="max(struct(cost, label)).label",
        strays=minority_blocks_expr,
        blocks=f"{minority_blocks_expr} + ceil(max(cost) / {config.block_shingles})",
    )
    distinct_regions_df = aggregate(
        regions_df.filter("strays > 0"),
        ["nodes", "main", "strays", "blocks"],
        region="min(region)",
    )
    with_blocks_df = extend(
        join_dimension(
            members_df,
            materialize(distinct_regions_df.drop("nodes"), "regions"),
            ["region"],
            "inner",
        ),
        block="IF(label = main, strays + pmod(xxhash64(node), blocks - strays), pmod(xxhash64(node), strays))",
    )
    paired_df = extend(
        with_blocks_df,
        partner="explode(sequence(0, IF(block < strays, blocks, strays) - 1))",
    )
    group_expr = "array(region, least(block, partner), greatest(block, partner))"
    return project(
        paired_df.filter("partner <> block"), ["node", "label"], group=group_expr
    )


def _compute_component_labels(
    docs: DataFrame, nodes_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each non-root node with the smallest node of its connected component as its ``label``."""
    neighbourhoods_df = materialize(
        config.forest.neighbourhoods(nodes_df), "neighbourhoods"
    )
    candidate_nodes_df = nodes_df.select("node", "n_shingles").join(
        neighbourhoods_df, "node", "semi"
    )
    prefiltered_df, _ = split_by_bloom_filter(
        keyed_texts(docs), project(neighbourhoods_df, key="node")
    )
    candidate_texts_df = project(prefiltered_df, ["text"], node="key").join(
        candidate_nodes_df, "node"
    )
    texts_df = materialize(
        candidate_texts_df.dropDuplicates(["node"]), "candidate-texts"
    )
    first_pass_df = connected_components(
        _verify_candidates(
            _top_candidate_pairs(neighbourhoods_df, config), texts_df, config
        )
    )

    members_df = materialize(
        relabel(
            project(neighbourhoods_df, ["region", "node"], label="node"),
            "label",
            first_pass_df,
        ),
        "members",
    )
    unresolved_df = _filter_unresolved_regions(members_df)
    linkable_df = _filter_linkable_nodes(
        materialize(texts_df.join(unresolved_df, "node", "semi"), "unsettled-texts"),
        config,
    )
    groups_df = _block_pairs(
        materialize(unresolved_df.join(linkable_df, "node"), "members"), config
    )
    second_pass_df = connected_components(
        _verify_candidates(groups_df, texts_df, config)
    )
    return materialize(
        relabel(first_pass_df, "label", second_pass_df).unionByName(second_pass_df),
        "components",
    )


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` and ``n_shingles``, with the smallest key in its group as ``label``."""
    signatures_df = materialize(_compute_signatures(docs, config), "signatures")
    distinct_sets_df = aggregate(
        signatures_df.filter("n_shingles > 0"),
        ["digest", "n_shingles"],
        node="min(key)",
        paths="first(paths)",
    )
    nodes_df = materialize(distinct_sets_df, "distinct-sets")
    labels_df = relabel(
        project(nodes_df, ["digest"], label="node"),
        "label",
        _compute_component_labels(docs, nodes_df, config),
    )
    return extend(
        join_dimension(signatures_df.drop("paths"), labels_df, ["digest"]),
        label="coalesce(label, key)",
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``.

    ``kept`` marks the document with that id; if rows share the id but differ in text, only one is marked. Null and
    empty texts have no shingles and match nothing. The similarity threshold is inclusive. Duplicate rows get the same
    result, and a group with only null ids has a null ``component_id``.
    """
    component_id_expr = f"IF(label.id = {MAX_DOC_ID}, doc_id, label.id)"
    return project(
        _assign_groups(docs, config),
        ["doc_id", "n_shingles"],
        component_id=component_id_expr,
        kept="key = label",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per group, with all columns: the row that ``near_duplicate_groups`` marks as ``kept``."""
    key_stats_df = aggregate(
        _assign_groups(docs, config),
        ["key"],
        n_rows="count(*)",
        kept="bool_and(key = label)",
    )
    duplicate_keys_df = materialize(
        key_stats_df.filter("n_rows > 1 OR NOT kept"), "losing-keys"
    )
    candidates_df, unaffected_df = split_by_bloom_filter(
        keyed_rows(docs), duplicate_keys_df
    )
    deduplicated_df = candidates_df.dropDuplicates(["key"]).join(
        duplicate_keys_df.filter("NOT kept"), "key", "left_anti"
    )
    return unpack_rows(unaffected_df.unionByName(deduplicated_df))
