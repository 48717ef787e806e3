"""Queries that apply each corpus operator to the full ``documents`` table in a data directory."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.literals import is_in, literal
from tillcast.llm.decontamination import flag_contamination
from tillcast.llm.documents import read_benchmark, read_documents
from tillcast.llm.feistel import FeistelCipher
from tillcast.llm.line_dedup import dedup_lines
from tillcast.llm.mixing import CorpusMix, MixConfig, Source
from tillcast.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tillcast.llm.pseudonyms import pseudonym_edits, pseudonymize
from tillcast.llm.quality import assess_quality
from tillcast.llm.secret_ledger import BASE_RULES, SecretLedger
from tillcast.llm.suffix_dedup import remove_repeated_spans
from tillcast.llm.token_counts import build_count_trees, recount_tokens
from tillcast.llm.token_store import TokenStore
from tillcast.llm.tokenizer import SharedTokenizer, resolve_tokenizer_path
from tillcast.operators.columns import project
from tillcast.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(volume=1.5, most_epochs=2)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.tillcast.pseudonym.secret"
_DEMO_KEY = "a public key, for trials only"


def weights_in_turn(sources: Sequence[Source]) -> dict[Source, int]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def _get_cipher(spark: SparkSession) -> FeistelCipher:
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if not key:
        warnings.warn(
            f"{SECRET_CONF_KEY} is not set, so anyone can reverse these pseudonyms",
            stacklevel=3,
        )
    return FeistelCipher((key or _DEMO_KEY).encode())


def _tokenizer(spark: SparkSession, tokenizer_dir: str | None) -> SharedTokenizer:
    return SharedTokenizer(spark, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's ``start``, ``n_tokens`` and token ID checksum."""
    spark = docs.sparkSession
    store = TokenStore(spark, output_dir or new_scratch_path(spark, "tokens"))
    store.write(docs, _tokenizer(spark, tokenizer_dir), EOS_TOKEN_ID)
    return project(
        store.documents(), ["doc_id", "start", "n_tokens"], ids_crc32="crc32(ids)"
    )


def adaptive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    return assess_quality(read_documents(spark, data_dir))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to random-access token files and return each document's offset."""
    return store_tokens(read_documents(spark, data_dir), output_dir, tokenizer_dir)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, using the key from the Spark session config."""
    return pseudonymize(read_documents(spark, data_dir), _get_cipher(spark))


def edited_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after pseudonymization, re-encoding only the text around the edits."""
    docs = read_documents(spark, data_dir)
    tokenizer = _tokenizer(spark, tokenizer_dir)
    trees = materialize(build_count_trees(docs, tokenizer), "count-trees")
    return project(
        recount_tokens(trees, pseudonym_edits(docs, _get_cipher(spark)), tokenizer),
        ["doc_id"],
        n_tokens="n_tokens_before",
        n_edits="n_edits",
        n_chars_encoded="n_chars_encoded",
        n_tokens_edited="n_tokens",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, returning each document's line counts and remaining text hash."""
    deduped_df = dedup_lines(read_documents(spark, data_dir))
    return project(
        deduped_df, ["doc_id", "n_lines", "n_dropped"], kept_sha256="sha2(text, 256)"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain items from the ``benchmark`` table and list the matching items."""
    return flag_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and target shards in a mix 1.5 times the corpus size."""
    return CorpusMix(
        read_documents(spark, data_dir), weights_in_turn, MIX_CONFIG
    ).usage()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def secret_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Reruns with the same ``output_dir`` only process new texts and rules."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = [rule.kind for rule in BASE_RULES]
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = {literal(kind)})))"
        for kind in kinds
    }
    base_spans = format_spans_sql(f"filter(spans, span -> {is_in('span.kind', kinds)})")
    ledger = SecretLedger(spark, output_dir or new_scratch_path(spark, "secret-ledger"))
    findings_df = ledger.scan(read_documents(spark, data_dir))
    return project(
        findings_df,
        doc_id="place.doc_id",
        **counts,
        base_sha256=f"sha2({base_spans}, 256)",
        spans=format_spans_sql("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes, returning each document's byte counts and remaining text hash."""
    return project(
        remove_repeated_spans(read_documents(spark, data_dir), length=400),
        ["doc_id", "n_bytes", "n_removed"],
        n_spans="CAST(size(removed) AS BIGINT)",
        kept_sha256="sha2(kept, 256)",
    )
