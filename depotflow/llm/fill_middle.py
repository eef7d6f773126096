"""Fill-in-the-middle: reorder a text so that a model learns to write its middle last.

A text is a row of units, by default code points.  A regular expression counts them; a
second one, made for the row, then takes the prefix (``a`` units), the middle (``b - a``)
and the rest in one match and writes them back in the order of the chosen form.  The
counted groups are possessive, so the match never goes back and takes the same time for
any cut.

``psm`` puts the middle behind prefix and suffix, ``spm`` starts with the suffix, and
``plain`` leaves the text as it is.  Cuts and forms follow from a digest of the document's
id, so that reruns agree.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.corpus import read_documents

#: Units that are counted as one match, first as many as possible: a count holds all its matches.
UNITS_AT_ONCE = (4096, 64, 1)


@dataclass(frozen=True)
class Layout:
    """How texts are cut and marked.

    ``unit`` has no capturing groups and never matches the empty text.  Where it stops
    matching, the rest of a text always goes to the suffix.
    """

    unit: str = r"(?s:.)"
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    #: Of 100 texts, so many stay plain; of 100 others, so many start with the suffix.
    plain_percent: int = 10
    spm_percent: int = 20
    seed: str = "1:"


def _literal(marker: str) -> str:
    """``marker`` as it must stand in the replacement of a match."""
    return re.sub(r"([\\$])", r"\\\1", marker)


def unit_count(text: Column, unit: str) -> Column:
    """Number of consecutive units from the start of ``text``."""
    count, rest = F.lit(0).cast("long"), text
    for step in UNITS_AT_ONCE:
        units = rf"(?:{unit}){{{step}}}+"
        count = count + F.regexp_count(rest, F.lit(rf"\G{units}")) * step
        rest = F.regexp_replace(rest, F.lit(rf"\A(?:{units})*+"), F.lit(""))
    return count


def drawn(seed: str, doc_id: Column, number: int) -> Column:
    """The ``number``-th (from 0) unsigned 32-bit number of a document's digest."""
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix_units``, ``middle_units`` and ``output``.

    A text that is empty or null (which counts as empty) or holds a marker stays plain and
    has no ``prefix_units`` and ``middle_units``.  Rows with the same id are cut at the same
    places if they are equally long; a null id is one more id.  If ``docs`` has columns named like the
    new ones, the new ones take their place.
    """
    added = ["n_units", "form", "prefix_units", "middle_units", "output"]
    markers = [layout.prefix, layout.suffix, layout.middle]
    text, unit = F.coalesce("row.text", F.lit("")), layout.unit
    rows = docs.select(F.struct("*").alias("row")).withColumn("n_units", unit_count(text, unit))
    cuts = [drawn(layout.seed, F.col("row.doc_id"), i) % (F.col("n_units") + 1) for i in (0, 1)]
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.contains(text, F.lit(marker))
    plain = (F.col("n_units") == 0) | marked | (drawn(layout.seed, F.col("row.doc_id"), 2) % 100 >= 100 - layout.plain_percent)
    spm = drawn(layout.seed, F.col("row.doc_id"), 3) % 100 < layout.spm_percent
    rows = rows.withColumns(
        {
            "form": F.when(plain, "plain").when(spm, "spm").otherwise("psm"),
            "prefix_units": F.when(~plain, F.least(*cuts)),
            "middle_units": F.when(~plain, F.greatest(*cuts) - F.least(*cuts)),
        }
    )
    pattern = F.format_string(rf"(?s)\A((?:{unit.replace('%', '%%')}){{%d}}+)((?:{unit.replace('%', '%%')}){{%d}}+)(.*+)", "prefix_units", "middle_units")
    p, s, m = map(_literal, markers)
    order = F.when(F.col("form") == "psm", rf"{p}$1{s}$3{m}$2").otherwise(rf"{s}$3{p}$1{m}$2")
    output = F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, order))
    own = [F.col("row").getField(name).alias(name) for name in docs.columns if name not in added]
    return rows.withColumn("output", output).select(*own, *added)


def restored(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The text that was written as ``output`` in ``form``."""
    p, s, m = (re.escape(x) for x in (layout.prefix, layout.suffix, layout.middle))
    psm = F.regexp_replace(output, F.lit(rf"(?s)\A{p}(.*?){s}(.*?){m}(.*+)"), F.lit("$1$3$2"))
    spm = F.regexp_replace(output, F.lit(rf"(?s)\A{s}(.*?){p}(.*?){m}(.*+)"), F.lit("$2$3$1"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def middle_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into code points and reordered: form, sizes, and digests of output and restored text."""
    made = fill_in_middle(read_documents(spark, tables_dir).select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
