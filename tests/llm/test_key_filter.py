import pytest

from tillcast.llm.key_filter import FILTER_WORDS, split_by_bloom_filter, anti_join_keys


@pytest.mark.parametrize(
    ("words", "most_through"), [(FILTER_WORDS, 500), (64, 750), (1, 5000)]
)
def test_bloom_filter_splits_all_rows_without_false_negatives(
    spark, words, most_through
):
    df = spark.range(5000).toDF("key")
    keys_df = spark.range(0, 5000, 10).toDF("key")
    candidates, non_matches = (
        [row.key for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys_df, words)
    )
    assert sorted(candidates + non_matches) == list(range(5000))
    assert set(range(0, 5000, 10)) <= set(candidates)
    assert len(candidates) <= most_through


def test_empty_key_set_yields_no_candidates(spark):
    candidates_df, non_matches_df = split_by_bloom_filter(
        spark.range(3).toDF("key"), spark.range(0).toDF("key")
    )
    assert (candidates_df.count(), non_matches_df.count()) == (0, 3)


def test_anti_join_with_keys_too_large_to_broadcast(spark, as_if_large):
    result = anti_join_keys(
        spark.range(100).toDF("key"), spark.range(0, 200, 2).toDF("key")
    )
    assert sorted(row.key for row in result.collect()) == list(range(1, 100, 2))
