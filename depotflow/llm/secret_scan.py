"""Find secrets and tell copied examples from live-looking ones by who owns them.

Patterns give candidate spans.  The digest of each candidate's value is counted over
the whole corpus: in how many repositories it stands and how many owners those have.
A value that many owners share, or that one owner has in many repositories, is an example
that gets copied around; one that stays in a few places looks live.  Long opaque strings
match no pattern of their own and are reported only if they look live.

All of it is DataFrame expressions, and no secret is written anywhere but its digest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.corpus import read_documents, staged


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret, and the fewest characters that group must have."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    #: A pattern the value must match too.
    also: str | None = None
    #: A pattern the value must not match.
    unlike: str | None = None


#: What looks opaque but isn't: paths and names of words and short numbers between separators,
#: UUIDs, and hexadecimal numbers, which have a kind of their own.
ORDINARY = (
    r"^(?:(?:[/_=+-]*+(?:[A-Z]?[a-z]++[0-9]{0,2}+|[A-Z]++|[0-9]{1,4}+)(?=[/_=+-]|$))*+[/_=+-]*+"
    r"|[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}|[0-9a-f]+)$"
)

KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", r"AKIA[A-Z0-9]{14,}"),
    Kind("hex", r"[0-9a-f]{16,}"),
)
#: Reported only if they look live: 24 or more characters, letters and digits mixed.
OPAQUE = Kind("opaque", r"[A-Za-z0-9+/_=-]{24,}", also=r"[A-Za-z][^A-Za-z]*[0-9]|[0-9][^0-9]*[A-Za-z]", unlike=ORDINARY)


def matches(text: Column, kind: Kind, number: int) -> Column:
    """All matches of a kind, left to right: number, characters since the last match, length, value's digest."""
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    between = F.split(text, kind.pattern, -1)

    def one(found: Column, n: Column) -> Column:
        secret = F.get(value, n)
        counts = F.length(secret) >= kind.least
        if kind.also:
            counts &= secret.rlike(kind.also)
        if kind.unlike:
            counts &= ~secret.rlike(kind.unlike)
        return F.struct(
            F.lit(number).alias("kind"),
            n.alias("n"),
            F.length(F.get(between, n)).alias("skipped"),
            F.length(found).alias("size"),
            F.when(counts, F.sha2(secret, 256)).alias("digest"),
        )

    return F.when(text.rlike(kind.pattern), F.transform(whole, one))


def candidates(docs: DataFrame, kinds: tuple[Kind, ...]) -> DataFrame:
    """``(row, doc_id, repository, owner, found)``: every row of ``docs`` with its matches of all kinds."""
    text = F.col("text")
    found = [F.coalesce(matches(text, kind, number), F.array()) for number, kind in enumerate(kinds)]
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", F.concat(*found).alias("found"))


def secret_spans(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, opaque: Kind = OPAQUE, shared_by: int = 3, copied_to: int = 10) -> DataFrame:
    """``(row, doc_id, spans)``: the secrets of every row of ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``repository`` and ``owner``.  A span has ``start`` and
    ``end`` in code points (end exclusive), ``kind`` (its number in ``kinds``; opaque ones
    follow), ``repositories`` and ``owners`` of its value and ``live``: fewer than
    ``shared_by`` owners have it, in fewer than ``copied_to`` repositories each on average.  Spans are in order of start, then kind.  A null owner
    counts as one owner; a null or empty text has no spans.
    """
    rows = staged(candidates(docs, (*kinds, opaque)), "secret-candidates")
    found = rows.select("row", "repository", "owner", F.inline("found"))
    upto = Window.partitionBy("row", "kind").orderBy("n")
    found = found.withColumn("end", F.sum(F.col("skipped") + F.col("size")).over(upto)).where("digest is not null")
    spread = found.select("digest", "owner", "repository").distinct().groupBy("digest", "owner").agg(F.count("*").alias("n"))
    spread = spread.groupBy("digest").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    live = (F.col("owners") < shared_by) & (F.col("repositories") < copied_to * F.col("owners"))
    known = found.join(spread, "digest").where((F.col("kind") < len(kinds)) | live)
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "kind", "end", "repositories", "owners", live.alias("live"))
    spans = known.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return rows.select("row", "doc_id").join(spans, "row", "left").withColumn("spans", F.coalesce("spans", F.array()))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document; a document stands for a repository and its source for the owner."""
    docs = read_documents(spark, tables_dir)
    found = secret_spans(docs.select("doc_id", "text", F.col("doc_id").alias("repository"), F.col("source").alias("owner")))
    names = F.array(*(F.lit(kind.name) for kind in (*KINDS, OPAQUE)))
    base = F.filter("spans", lambda x: x["kind"] < len(KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(number(i).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS)),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"),
    )
