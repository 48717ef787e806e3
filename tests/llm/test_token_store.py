import json
import random
import zlib
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_text,
    make_document_rows,
    run_sql,
)
from tillcast.llm import direct_codes, queries, tokenizer
from tillcast.llm.token_store import TokenStore
from tillcast.llm.tokenizer import PieceEncoder, SharedTokenizer, resolve_tokenizer_path

FRAGMENTS = [
    *"aZs7 \t\n\r.,!?'é字Σ\xa0",
    chr(0x301),
    chr(0x2003),
    "  ",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
)
VALUES = st.lists(
    st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)), max_size=60
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text()
    return PieceEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    assert encoder.can_cut
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.encode(pa.array(["skipped", *texts])[1:]).ids_per_text().to_pylist()
        == expected
    )


def test_batch_encoding_preserves_per_word_token_ids(encoders):
    encoder, reference_tokenizer = encoders
    symbols = [*map(chr, range(0x21, 0x370)), "'s", "<|endoftext|>"]
    rng = random.Random(0)
    words = [
        rng.choice(" \t\n") + "".join(rng.choices(symbols, k=rng.randint(1, 4)))
        for _ in range(5000)
    ]
    for text in ("".join(words), "".join(reversed(words))):
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).ids_per_text().to_pylist() == [expected]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_PIECES", 5)
    encoder, reference_tokenizer = encoders
    for text in (generate_text(1, 30), generate_text(2, 30), generate_text(1, 30)):
        assert encoder.encode(pa.array([text])).ids_per_text().to_pylist() == [
            reference_tokenizer.encode(text).ids
        ]


@pytest.mark.parametrize(
    ("limit", "size"), [("REMEMBERED_PIECES", 100), ("REMEMBERED_BYTES", 1000)]
)
def test_cache_eviction_retains_frequent_words(limit, size, monkeypatch):
    monkeypatch.setattr(tokenizer, limit, size)
    encoder = PieceEncoder(
        Path(resolve_tokenizer_path(queries.TOKENIZER_FILE)).read_text()
    )
    texts = [pa.array([f"{generate_text(seed, 10)} frequent"]) for seed in range(100)]
    for text in texts[:50]:
        encoder.encode(text)
    with mock.patch.object(
        encoder, "_encode_pieces", wraps=encoder._encode_pieces
    ) as encode_pieces:
        for text in texts[50:] + texts[:50]:
            encoder.encode(text)
    cache_misses = [
        piece
        for call in encode_pieces.call_args_list
        for piece in call.args[0].to_pylist()
    ]
    assert len(cache_misses) > 900 and " frequent" not in cache_misses


def test_unsplittable_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = PieceEncoder(json.dumps(config))
    text = "one\ntwo, three"
    assert not encoder.can_cut
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert encoder.encode(pa.array([text, ""])).ids_per_text().to_pylist() == [
        expected,
        [],
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(VALUES, st.sampled_from([None, (32,), (8, 8, 8, 8), (1, 7, 24)]))
def test_direct_codes_support_random_access_and_sequential_decoding(values, widths):
    values = np.tile(np.array(values, np.uint32), 37)
    levels = [
        direct_codes.Level.from_row(level.to_row())
        for level in direct_codes.encode(values, widths)
    ]
    positions = np.random.default_rng(0).permutation(len(values))
    assert (direct_codes.access(levels, positions) == values[positions]).all()
    assert (direct_codes.decode(levels, len(values)) == values).all()


def test_bit_widths_adapt_to_values_and_reject_overflow():
    assert direct_codes.optimal_widths(np.array([5] * 99 + [40_000], np.uint32)) == [
        3,
        13,
    ]
    with pytest.raises(ValueError, match="more than 8 bits"):
        direct_codes.encode(np.array([256]), (4, 4))


def test_store_round_trips_documents_and_supports_random_access(spark, tmp_path):
    path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    rows = EDGE_CASE_ROWS + make_document_rows(
        *(generate_text(seed, 50) for seed in range(40))
    )
    reference_tokenizer = Tokenizer.from_file(path)
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, rows),
        SharedTokenizer(spark, path),
        end_id=1,
        segment_tokens=300,
    )

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = [
        (
            row[0],
            [
                *reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
                1,
            ],
        )
        for row in rows
    ]
    assert sorted_rows(zip((row.doc_id for row in stored_rows), ids)) == sorted_rows(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(token_ids) for token_ids in ids]
    ).tolist()

    sequence = np.concatenate(ids)
    positions = [*range(0, len(sequence), 97), len(sequence) - 1]
    positions_df = spark.createDataFrame(
        pa.table({"position": [*positions, 0, None, -1, len(sequence)]})
    )
    assert sorted(store.tokens_at(positions_df).collect()) == [
        (position, sequence[position]) for position in sorted(set(positions))
    ]

    store.write(documents(spark, []), SharedTokenizer(spark, path), end_id=1)
    assert store.documents().collect() == []


def test_sample_document_checksums_match_reference(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    texts = run_sql(sample_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    ids = [
        np.array([*encoding.ids, 1], "<u4")
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    result = queries.token_files(spark, sample_dir).toArrow().sort_by("start")
    assert result["ids_crc32"].to_pylist() == [
        zlib.crc32(token_ids) for token_ids in ids
    ]
