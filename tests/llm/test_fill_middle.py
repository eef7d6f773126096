"""Fill-in-the-middle texts against plain slicing."""

from __future__ import annotations

import hashlib

from corpus_rows import SCHEMA, by_row, documents
from pyspark.sql import functions as F

from depotflow.llm.fill_middle import Layout, fill_in_middle, middle_filling_texts, restored


def sliced(doc_id: int | None, units: list[str]) -> tuple:
    """Number of units, form, sizes and output, as the operator should give them."""
    text, n = "".join(units), len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    drawn = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or drawn[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in drawn[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if drawn[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slicing(spark):
    rows = documents(number=300)
    odd = ["a<M>b", "<P", "S><", "\U0001f600\U0001f469‍\U0001f680 é" * 9, "$1\\2$", "\r\n \x85", "x" * 8192, "x" * 4097]
    rows += [(5000 + 10 * i + j, text, None, None, None) for i, text in enumerate(odd) for j in range(8)]
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    found = made.select("doc_id", "n_units", "form", "prefix_units", "middle_units", "output", restored(F.col("output"), F.col("form")))
    want = [(doc_id, *sliced(doc_id, list(text or "")), text or "") for doc_id, text, *_ in rows]
    assert by_row(found.collect()) == by_row(want)
    assert {row[2] for row in want} == {"plain", "psm", "spm"}


def test_words_as_units_and_clashing_names(spark):
    texts = ["one two  three\nfour ", " lead", "one", "a b c d e f g"]
    docs = spark.createDataFrame([(i, text, i, "mine") for i, text in enumerate(texts)], "doc_id long, text string, form int, row string")
    found = fill_in_middle(docs, Layout(unit=r"\s*+\S++|\s++"))
    assert found.columns == ["doc_id", "text", "row", "n_units", "form", "prefix_units", "middle_units", "output"]
    units = [["one", " two", "  three", "\nfour", " "], [" lead"], ["one"], ["a", " b", " c", " d", " e", " f", " g"]]
    got = found.select("doc_id", "row", "n_units", "form", "prefix_units", "middle_units", "output").collect()
    assert by_row(got) == by_row([(i, "mine", *sliced(i, u)) for i, u in enumerate(units)])


def test_very_long_text(spark):
    text = "a\U0001f600 " * 1_500_000
    docs = spark.createDataFrame([(3, "x"), (4, "x"), (7, "x")], "doc_id long, text string").withColumn("text", F.lit(text))
    made = fill_in_middle(docs).select("n_units", (restored(F.col("output"), F.col("form")) == F.col("text")).alias("same"))
    assert {tuple(row) for row in made.collect()} == {(len(text), True)}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert middle_filling_texts(spark, str(tmp_path)).count() == 0
