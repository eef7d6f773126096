"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import corpus_pipeline
from corpus_rows import SCHEMA, documents

from depotflow.llm import byte_bpe


def test_pipeline_runs_all_stages(spark, tmp_path):
    spark.createDataFrame(documents(number=200), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert result
    encoding = byte_bpe.load_encoding()
    for row in result:
        assert byte_bpe.decode(encoding, bytes(row.ids)).decode() == row.text
        assert row.n_chars == len(row.text) and row.n_tokens == len(row.ids) / 4


def test_stages_keep_the_columns_and_take_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() == 0
