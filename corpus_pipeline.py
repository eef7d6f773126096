"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written
and read again before the next stage.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.llm import byte_bpe, line_dedup, line_quality, simhash_dedup, source_mix
from depotflow.llm.corpus import read_documents, staged


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail or lose too much text."""
    return line_quality.clean_documents(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that five or more documents hold from all but one of them."""
    return line_dedup.drop_repeated_lines(docs, min_chars=40, min_docs=5).select(docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in 3 bits or fewer."""
    return simhash_dedup.keep_one_per_group(docs, max_bits=3, shingle_words=3)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents less or more often, to its target weight."""
    return source_mix.mix_sources(docs, weights=(5, 2, 1), max_repeats=3)


def token_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's byte-level BPE token ids and their number."""
    encoded = byte_bpe.encode_documents(docs)
    return encoded.withColumn("n_tokens", byte_bpe.token_count())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_deduplication),
    ("near_dedup", near_deduplication),
    ("source_mix", source_mixing),
    ("byte_bpe", token_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared work folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
