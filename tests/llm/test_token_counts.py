import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sorted_rows,
    generate_text,
    make_document_rows,
)
from tillcast.llm import queries
from tillcast.llm.edits import EDITS_ARROW_TYPE, Edit, edited
from tillcast.llm.token_counts import TokenCountTree, build_count_trees, recount_tokens
from tillcast.llm.tokenizer import SharedTokenizer, resolve_tokenizer_path
from tillcast.sources.scratch import materialize

REPLACEMENTS = [
    "",
    "",
    " ",
    "x",
    ".",
    "\n",
    "  ",
    "'s",
    "😀",
    "\xa0",
    generate_text(0, 300),
]


def make_revisions(spark, rows):
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "edits": EDITS_ARROW_TYPE}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def random_edits(text, seed):
    rng = random.Random(f"{seed} {text}")
    starts = sorted({rng.randint(0, len(text)) for _ in range(6)})
    ends = [
        min(start + rng.choice([0, 1, 2, 400]), limit)
        for start, limit in zip(starts, [*starts[1:], len(text)])
    ]
    return [
        Edit(start, end, rng.choice(REPLACEMENTS)) for start, end in zip(starts, ends)
    ]


def make_token_counter(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: len(reference_tokenizer.encode(text, add_special_tokens=False))


def test_tree_locates_leaves_and_updates_sums():
    tree = TokenCountTree.over(np.array([[4, 1], [0, 0], [6, 2], [5, 3], [1, 1]]))
    assert [tree.locate(position) for position in (-1, 3, 4, 99)] == [
        (8, 0, 4),
        (8, 0, 4),
        (10, 4, 10),
        (12, 15, 16),
    ]
    tree.put(11, np.array([[2, 7], [3, 9]]))
    assert (
        tree.sums
        == TokenCountTree.over(np.array([[4, 1], [0, 0], [6, 2], [2, 7], [3, 9]])).sums
    ).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_incremental_counts_stay_exact_across_revisions(spark, name):
    tokenizer = SharedTokenizer(spark, resolve_tokenizer_path(name))
    count_tokens = make_token_counter(resolve_tokenizer_path(name))
    dense_texts = [
        "".join(random.Random(seed).choices("ab .\n", k=600)) for seed in range(150)
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(
        *dense_texts, *(generate_text(seed, 150) for seed in range(50))
    )
    trees_df, texts = build_count_trees(documents(spark, rows), tokenizer), [
        (row[0], row[1] or "") for row in rows
    ]
    for iteration in range(3):
        revisions = [
            (doc_id, text, random_edits(text, iteration)) for doc_id, text in texts
        ]
        trees_df = materialize(
            recount_tokens(trees_df, make_revisions(spark, revisions), tokenizer),
            "trees",
        )
        texts = [(doc_id, edited(text, edits)) for doc_id, text, edits in revisions]
        assert collect_sorted(trees_df, "doc_id", "text", "n_tokens") == sorted_rows(
            (*row, count_tokens(row[1])) for row in texts
        )
    assert (
        trees_df.filter("doc_id = 905")
        .selectExpr("n_chars_encoded / length(text)")
        .first()[0]
        < 0.05
    )


def test_recount_handles_invalid_edits_and_empty_input(spark):
    path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    tokenizer = SharedTokenizer(spark, path)
    count_tokens = make_token_counter(path)
    text = "one two three"
    revisions = [
        (
            0,
            text,
            [
                Edit(6, 99, "!"),
                Edit(-5, 3, None),
                Edit(4, 7, "2"),
                Edit(None, 1, "x"),
                None,
            ],
        ),
        (1, "not the text of this tree", [Edit(0, 1, "x")]),
        (2, text, None),
        (3, None, [Edit(0, 0, "new")]),
    ]
    trees_df = build_count_trees(
        documents(spark, make_document_rows(text, text, text, None)), tokenizer
    )
    result = recount_tokens(trees_df, make_revisions(spark, revisions), tokenizer)
    assert collect_sorted(
        result, "doc_id", "text", "n_edits", "n_tokens_before", "n_tokens"
    ) == [
        (0, " 2!", 3, 3, count_tokens(" 2!")),
        (1, None, 0, 3, 3),
        (2, None, 0, 3, 3),
        (3, "new", 1, 0, 1),
    ]
    assert (
        recount_tokens(
            build_count_trees(documents(spark, []), tokenizer),
            make_revisions(spark, []),
            tokenizer,
        ).collect()
        == []
    )


@pytest.mark.filterwarnings("ignore:.*anyone can reverse")
def test_pseudonymized_sample_token_counts_match_reference(spark, sample_dir):
    count_tokens = make_token_counter(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    pseudonymized_rows = queries.pseudonymized_texts(spark, sample_dir).collect()
    assert collect_sorted(
        queries.edited_token_counts(spark, sample_dir),
        "doc_id",
        "n_edits",
        "n_tokens_edited",
    ) == (
        sorted_rows(
            (row.doc_id, row.n_pseudonyms, count_tokens(row.text))
            for row in pseudonymized_rows
        )
    )
