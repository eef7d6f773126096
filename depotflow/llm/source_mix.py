"""Mix the sources of a corpus to target weights by hash thresholds.

Every document has a fixed hash.  A source that should give a share of its words
takes the documents whose hash lies below a threshold.  The threshold comes from
histograms: words are summed by source and hash bucket, the bucket in which the
budget runs out is split again, and so on to single documents.  Nothing is
sorted, and a larger budget takes a superset of a smaller one, apart from the small
documents that fill up what the last one leaves.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.corpus import read_documents, staged

#: Bits of the document hash that each round of refining looks at, and their number.
LEVEL_BITS, LEVELS = 12, 4


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def hash_prefix(levels: int) -> Column:
    """The first ``levels`` groups of bits of a document's hash."""
    return F.shiftrightunsigned("hash", 64 - levels * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``(source, source_size, target)`` from one row per source with its ``source_size``.

    Sources in code point order, null last, get ``weights`` in turn.  They share the
    sum of all sizes by weight; a target stops at ``max_repeats`` times its source's
    size, and the excess is shared again until no target is above.  That is the same
    as ``min(cap, level * weight)`` for one common level, which running sums over the
    sources in order of ``cap / weight`` give at once.  The table has one row per
    source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = caps.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    levels = levels.withColumn("level", F.first(fits, ignorenulls=True).over(everything))
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def runs_out(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source, bucket, words, left)``: the hash bucket in which each source's budget runs out.

    ``rows`` has ``source``, ``hash`` and ``size``; ``budgets`` has ``source`` and ``budget``.
    Each round sums words by bucket of the hash inside the bucket that the round
    before found, at most 2 to the power of ``LEVEL_BITS`` buckets a source.  The last
    bucket holds ``words`` and begins with ``left`` of the budget to spend.  A source
    whose rows all fit has no result.
    """
    found = budgets.select("source", F.col("budget").alias("left"))
    for level in range(1, LEVELS + 1):
        near = found.withColumnRenamed("source", "mixed")
        inside = F.col("source").eqNullSafe(F.col("mixed"))
        if level > 1:
            inside &= hash_prefix(level - 1) == F.col("bucket")
        sums = rows.join(near, inside).groupBy("source", "left", hash_prefix(level).alias("next"))
        sums = sums.agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("next"))
        sums = sums.withColumn("before", upto - F.col("words"))
        ends = (F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left"))
        found = sums.where(ends).select("source", F.col("next").alias("bucket"), "words", (F.col("left") - F.col("before")).alias("left"))
    return found


def thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``copies`` (of the whole source) and what is taken once more.

    Taken once more are documents whose hash prefix lies below ``threshold``, and
    then, for the rest of the budget, which is less than the next document, those of
    at most ``small`` words below ``small_threshold``.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plans = targets.withColumn("copies", whole.cast("long"))
    budget = F.col("target") - F.col("copies") * F.col("source_size")
    first = runs_out(rows, plans.select("source", budget.alias("budget")))
    first = first.select(F.col("source").alias("mixed"), F.col("bucket").alias("threshold"), F.col("left").alias("budget"))
    first = staged(first.withColumn("small", F.floor(F.col("budget") / 2)), "mix-thresholds")
    fits = F.col("source").eqNullSafe(F.col("mixed")) & (hash_prefix(LEVELS) >= F.col("threshold")) & (F.col("size") <= F.col("small"))
    rest = runs_out(rows.join(first, fits).select("source", "hash", "size"), first.select(F.col("mixed").alias("source"), "budget"))
    nearer = (2 * F.col("left") >= F.col("words")).cast("long")
    rest = rest.select(F.col("source").alias("rest"), (F.col("bucket") + nearer).alias("small_threshold"))
    plans = plans.join(first, F.col("source").eqNullSafe(F.col("mixed")), "left").join(rest, F.col("source").eqNullSafe(F.col("rest")), "left")
    plans = plans.fillna(0, ["threshold", "small"]).fillna(2 ** (LEVELS * LEVEL_BITS), ["small_threshold"])
    return plans.drop("mixed", "rest", "budget")


def plan_mix(docs: DataFrame, weights: Sequence[float], max_repeats: int) -> tuple[DataFrame, DataFrame]:
    """All documents' sizes without their texts, and one row per source with its target and threshold."""
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), mix_hash().alias("hash"), word_count().alias("size"))
    sized = staged(sized, "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sources, weights, max_repeats), "mix-targets")
    return sized, staged(thresholds(sized, targets), "mix-plan")


def mix_hash() -> Column:
    """A document's fixed place in its source; rows that repeat id and text share it."""
    return F.xxhash64("doc_id", "text")


def times_taken() -> Column:
    """How often a document is taken, from its ``hash`` and ``size`` and its source's row of ``thresholds``."""
    prefix = hash_prefix(LEVELS)
    once_more = (prefix < F.col("threshold")) | ((F.col("size") <= F.col("small")) & (prefix < F.col("small_threshold")))
    return F.when(F.col("size") > 0, F.col("copies") + once_more.cast("long")).otherwise(0)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``docs`` with each row as often as the mix takes it (0 to ``max_repeats`` times).

    Sizes are words; see ``source_targets`` for the shares.  Documents are taken
    whole, so a source misses its target by part of a document.  Rows that repeat id
    and text are taken together.  A document without words is never taken.
    Columns stay as they are.
    """
    _, limits = plan_mix(docs, weights, max_repeats)
    rows = docs.select(F.struct("*").alias("row"), mix_hash().alias("hash"), word_count().alias("size"))
    met = rows.join(limits, F.col("row.source").cast("string").eqNullSafe(F.col("source")))
    taken = met.select("row", F.explode(F.array_repeat(F.lit(0), times_taken().cast("int"))))
    return taken.select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix of all documents takes: sources weigh 5, 2, 1 in turn, each at most 3 times."""
    sized, limits = plan_mix(read_documents(spark, tables_dir), weights=(5, 2, 1), max_repeats=3)
    limits = limits.withColumnRenamed("source", "mixed")
    met = sized.join(limits, F.col("source").eqNullSafe(F.col("mixed")))
    return met.select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken"))
