import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    filtered_rows,
    sorted_rows,
    generate_text,
    make_document_rows,
    run_sql,
)
from tests.support import assert_same_rows
from tillcast.llm import queries, queries_sql
from tillcast.llm.components import connected_components
from tillcast.llm.lsh_forest import LSHForest
from tillcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def mutate_text(text, n_changes, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"w{rng.randrange(3)}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        run_sql(sample_dir, queries_sql.NEAR_DUPLICATES),
    )


def test_groups_match_brute_force_in_dense_lsh_buckets(spark):
    # Many variants are similar to the original but not to each other, and many other texts share a passage.
    original = generate_text(1, 150)
    passage = generate_text(2, 60)
    phrase = generate_text(3, 14).split()
    texts = [mutate_text(original, 2 + seed % 4, seed) for seed in range(200)]
    texts += [
        f"{passage} {generate_text(1000 + seed, 3 + seed % 30)}" for seed in range(100)
    ]
    texts += [
        original,
        original.replace("a", "A"),
        " ".join(phrase),
        " ".join(phrase[:12]),
        " ".join(phrase[3:]),
        "a b",
        "A\tb",
    ]
    doc_words = [text.replace("A", "a").split() for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in doc_words
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]

    config = SimilarityConfig(
        forest=LSHForest(neighbours=1), first_candidates=1, block_shingles=5000
    )
    result = near_duplicate_groups(documents(spark, make_document_rows(*texts)), config)
    assert collect_sorted(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == sorted_rows(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_components(range(len(shingles)), edges).items()
    )


def test_keeps_one_row_per_group(spark):
    near_duplicate = mutate_text(generate_text(905, 40_000), 100, 0)
    duplicates = [
        (2000, near_duplicate),
        (None, generate_text(907, 90)),
        (2001, generate_text(909, 30)),
        (2002, "ONE"),
    ]
    assert filtered_rows(
        drop_near_duplicates(documents(spark, EDGE_CASE_ROWS + duplicates))
    ) == sorted_rows(set(EDGE_CASE_ROWS))


def test_lsh_collision_rate_follows_jaccard_similarity():
    forest = LSHForest()
    hashes = np.random.default_rng(0).integers(0, 2**64, (500, 100), np.uint64)
    overlapping_sets = hashes[:, :90], hashes[:, 10:]
    left_buckets, right_buckets = (
        forest.paths(list(sets)).flatten().field("region").to_numpy()
        for sets in overlapping_sets
    )
    assert (left_buckets == right_buckets).mean() == pytest.approx(
        0.8**forest.least_depth, abs=0.02
    )
    assert (left_buckets == right_buckets).reshape(-1, forest.trees).any(axis=1).all()


def test_connected_components_on_chain_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(100, 130)),
        *((299, n) for n in range(200, 300)),
    ]
    result = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["node", "other"]))
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(result.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
