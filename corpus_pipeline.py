"""Corpus pipeline from raw documents to token files: quality-filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes the Spark session, the output of the previous stage, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.decontamination import decontaminate
from tillcast.llm.documents import read_benchmark, read_documents, spread
from tillcast.llm.mixing import CorpusMix
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.quality import filter_quality
from tillcast.llm.queries import MIX_CONFIG, store_tokens, weights_in_turn
from tillcast.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules for their language and source."""
    return filter_quality(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (at least 80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, repeated as often as they are sampled and with their original IDs."""
    return CorpusMix(docs, weights_in_turn, MIX_CONFIG).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows of the mix to token files and return each row's location in them."""
    return store_tokens(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("near_dedup", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = spread(materialize(stage(spark, docs, sf_dir), name))
    return docs
