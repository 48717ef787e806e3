from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    filtered_rows,
    sorted_rows,
    generate_text,
    split_words,
)
from tillcast.llm import queries
from tillcast.llm.mixing import (
    CorpusMix,
    MixConfig,
    permute_indices,
    shard_draws,
    allocate_word_budgets,
)


def test_redistributes_budget_from_capped_sources():
    config = MixConfig(volume=1.5, most_epochs=2)
    assert allocate_word_budgets([10, 100, 890, 0], [5, 2, 1, 5], config) == [
        20,
        200,
        1280,
        0,
    ]
    assert allocate_word_budgets([400, 400], [1, 2], config) == [400, 800]
    assert allocate_word_budgets([10, 90], [1, 0], config) == [20, 0]


@pytest.mark.parametrize("quotas", [[700, 0, 1, 299], [3 * 10**9, 5, 2 * 10**9]])
def test_shards_split_every_quota_exactly_and_evenly(quotas):
    offsets, counts = map(
        np.array,
        zip(*(shard_draws(np.array(quotas), 13, shard, seed=1) for shard in range(13))),
    )
    assert counts.sum(axis=0).tolist() == quotas
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_counts_match_hypergeometric_mean_and_variance():
    counts = [
        shard_draws(np.array([300, 700]), 10, 7, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.4)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.15)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_blocks_are_sampled_without_replacement(size):
    assert sorted(permute_indices(np.arange(size), size, [1, 2])) == list(range(size))


def test_sources_meet_their_targets_with_whole_documents(spark):
    sources = ["big"] * 6 + ["Small", "Ä", None]
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(n, 20 + n % 50), "en", sources[n % len(sources)])
        for n in range(600)
    ]
    weights = {"big": 1, "Small": 5, "Ä": 0.05, None: 0.2, "web": 1}
    config = MixConfig(volume=1, block_words=100, shard_blocks=60)
    mix = CorpusMix(documents(spark, rows), weights, config)
    usage = mix.usage().toPandas()

    assert sorted(usage["size"]) == sorted(len(split_words(row[1])) for row in rows)
    assert usage[usage.source == "é"].taken.sum() == 0
    for _, source_usage in usage[usage["size"] > 0].groupby("source", dropna=False):
        epochs = source_usage.taken / source_usage["size"]
        assert set(epochs) <= {0, 1, 2} and epochs.max() - epochs.min() <= 1
        assert set(source_usage.source_size) == {source_usage["size"].sum()}
        assert (
            abs(source_usage.taken.sum() - source_usage.target.iloc[0])
            <= source_usage["size"].max() / 2
        )
    assert usage[usage.source == "big"].shards.explode().nunique() == mix.shards > 5

    mixed = filtered_rows(mix.documents())
    assert set(mixed) <= set(rows)
    assert Counter(len(split_words(row[1])) for row in mixed) == Counter(
        usage["size"].repeat(usage.shards.map(len))
    )

    reordered_usage = CorpusMix(
        documents(spark, rows[::-1]).repartition(7), weights, config
    ).usage()
    assert collect_sorted(reordered_usage, "doc_id", "shards") == collect_sorted(
        mix.usage(), "doc_id", "shards"
    )


def test_sample_mix_is_150_percent_of_corpus_size(spark, sample_dir):
    usage = queries.source_mix(spark, sample_dir).toPandas()
    sources = usage.groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum")
    )
    assert sources.target.sum() == pytest.approx(1.5 * usage["size"].sum())
    target_per_weight = (sources.target / np.resize([5, 2, 1], len(sources)))[
        sources.target < 2 * sources["size"]
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())
    np.testing.assert_allclose(sources.taken, sources.target, rtol=0.1)


def test_empty_table_and_blank_documents(spark):
    assert filtered_rows(CorpusMix(documents(spark, []), {}).documents()) == []
    usage = CorpusMix(
        documents(spark, EDGE_CASE_ROWS[:3]), queries.weights_in_turn
    ).usage()
    assert collect_sorted(usage, "size", "target", "taken") == sorted_rows(
        [(0, 0.0, 0)] * 3
    )
