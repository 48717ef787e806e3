"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.sizes import get_input_bytes, get_max_partition_bytes
from tillcast.sources.scratch import materialize


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``label``. Nodes missing from ``labels`` are left unchanged."""
    joined_df = df.join(
        project(labels, **{column: "node"}, _found="label"), column, "left"
    )
    return extend(joined_df, **{column: f"coalesce(_found, {column})"}).select(
        *df.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return project(
        edges.filter("node <> other"),
        node="greatest(node, other)",
        other="least(node, other)",
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, return each non-minimum node with its component's minimum as ``label``.

    Each iteration links every node to its smallest neighbour, flattens the resulting trees by pointer jumping, and
    contracts each tree to its root. The numbers of iterations and jumps are both logarithmic in the component size,
    even for a path graph. Every step is materialized, which truncates the lineage and lets Spark split a join that is
    skewed on the root of a giant component.
    """
    edges = materialize(_normalize_edges(input_edges), "links")
    num_partitions = max(
        input_edges.sparkSession.sparkContext.defaultParallelism,
        get_input_bytes(edges) // get_max_partition_bytes(edges),
    )

    def checkpoint(df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(num_partitions), "components")

    labels = project(edges, ["node"], label="other").filter("false")
    while not edges.isEmpty():
        roots = checkpoint(aggregate(edges, ["node"], label="min(other)"))
        while not roots.join(project(roots, label="node"), "label", "semi").isEmpty():
            roots = checkpoint(relabel(relabel(roots, "label", roots), "label", roots))
        labels = (
            roots
            if labels.isEmpty()
            else checkpoint(relabel(labels, "label", roots).unionByName(roots))
        )
        edges = checkpoint(
            _normalize_edges(
                relabel(relabel(edges, "node", roots), "other", roots)
            ).distinct()
        )
    return labels
