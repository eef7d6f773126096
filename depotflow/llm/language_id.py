"""Language identification by interpolated Kneser-Ney character models.

Each language gets a model of character n-grams, fitted on a bounded sample of
labelled documents.  The models of all languages share sorted arrays of n-gram
hashes; beside each hash stand the values of the languages that have the n-gram.  A text goes
to the language under which it has the lowest cross-entropy per character.  If even
that is higher than nearly all held-back texts of the language had, the answer is
marked as rejected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.corpus import read_documents, slices

#: Characters in the longest n-gram.
ORDER = 4
#: Share of a count that goes to shorter n-grams.
DISCOUNT = 0.75
#: Characters of text that are scored at once.
CHARS_AT_ONCE = 100_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def folded() -> np.ndarray:
    """For each code point: its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters(text: str) -> np.ndarray:
    """A text as folded code points: words of letters between single spaces, one at each end."""
    codes = folded()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    return codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]


def gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each character, for 0 to ``ORDER`` characters."""
    hashes = [np.zeros(codes.size, np.uint64)]
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for size in range(1, ORDER + 1):
        before = np.r_[np.zeros(1, np.uint64), hashes[-1][:-1]]
        hashes.append((before ^ (before >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + mixed + np.uint64(size))
    return hashes


def count_grams(texts: Sequence[str]) -> list[dict[str, np.ndarray]]:
    """Kneser-Ney counts of one language, for n-grams of 1 to ``ORDER`` characters.

    Each table has the n-gram's hash, the hashes of its context (without the last
    character) and of its rest (without the first), and its count: occurrences for the
    longest n-grams, different characters before it for shorter ones.
    """
    parts = [gram_hashes(letters(text)) for text in texts]
    hashes = [np.concatenate([p[n][ORDER:] for p in parts]) for n in range(ORDER + 1)]
    contexts = [np.concatenate([p[n][ORDER - 1 : -1] for p in parts]) for n in range(ORDER)]
    tables: list[dict[str, np.ndarray]] = []
    at = np.arange(hashes[0].size)
    for size in range(ORDER, 0, -1):
        gram, first, seen = np.unique(hashes[size][at], return_index=True, return_counts=True)
        at = at[first]
        tables.append({"gram": gram, "context": contexts[size - 1][at], "rest": hashes[size - 1][at], "count": seen})
    return tables[::-1]


class HashArray:
    """Sorted hashes, each with one entry for every language that has it."""

    def __init__(self, hashes: np.ndarray, languages: np.ndarray, values: np.ndarray):
        """The arguments list the entries in any order."""
        order = np.argsort(hashes, kind="stable")
        self.hashes, firsts = np.unique(hashes[order], return_index=True)
        #: Where each hash's entries start; the last element is their number.
        self.firsts = np.r_[firsts, hashes.size]
        self.languages, self.values = languages[order], values[:, order]
        #: Where the hashes with the same first bits start; a search only looks on from there.
        self.shift = np.uint64(64 - min(20, int(self.hashes.size).bit_length() + 1))
        steps = np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(self.hashes, steps)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted hashes are there, and where."""
        place = self.starts.take((wanted >> self.shift).view(np.int64))
        late = np.flatnonzero(self.hashes.take(place, mode="clip") < wanted)
        while late.size:
            place[late] += 1
            late = late[(self.hashes.take(place[late], mode="clip") < wanted[late]) & (place[late] < self.hashes.size)]
        known = np.flatnonzero(self.hashes.take(place, mode="clip") == wanted)
        return known, np.minimum(place[known], self.hashes.size - 1)

    def add_to(self, totals: np.ndarray, texts: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> None:
        """Add to ``totals``, by text and language, the ``values`` of the entries of all ``wanted`` hashes."""
        known, place = self.find(wanted)
        pairs, times = texts.take(known) * self.hashes.size + place, 1
        if len(totals) * self.hashes.size < 16 * wanted.size:  # few enough to count what repeats within a text
            counts = np.bincount(pairs)
            pairs = np.flatnonzero(counts)
            times = counts.take(pairs)
        text, place = np.divmod(pairs, self.hashes.size)
        first = self.firsts.take(place)
        sizes = self.firsts.take(place + 1) - first
        ends = np.cumsum(sizes)
        entry = np.arange(sizes.sum()) + np.repeat(first - ends + sizes, sizes)
        cells = np.repeat(text * totals.shape[1], sizes) + self.languages.take(entry)
        found = values.take(entry) * np.repeat(np.broadcast_to(times, sizes.shape), sizes)
        totals += np.bincount(cells, found, totals.size).reshape(totals.shape)


@dataclass
class Models:
    """The models of all languages over shared sorted arrays, as large as the n-grams that each language has.

    The log-probability of a character is a sum over the lengths of the n-grams that end
    there: the weight that the context gives to shorter n-grams, and what the n-gram itself
    adds to that.  Both are 0 for an n-gram that the language lacks.
    """

    languages: list[str]
    #: For each length from 1: what an n-gram adds, and its weight as the context of the next character.
    grams: list[HashArray]
    #: For each language: log-probability of a character that it lacks.
    floors: np.ndarray
    #: Highest accepted cross-entropy of each language.
    limits: np.ndarray

    def cross_entropies(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """By text and language, in nats per character; texts are folded and not empty."""
        gap = np.full(ORDER, 32, np.uint32)  # keeps a text's n-grams out of the text before
        hashes = gram_hashes(np.concatenate([part for text in texts for part in (gap, text)]))
        sizes = np.array([text.size for text in texts])
        text = np.arange(sizes.size)
        ends = np.cumsum(sizes + ORDER) - 1
        number = np.repeat(text, sizes)
        places = np.arange(number.size) + (number + 1) * ORDER
        total = np.zeros((sizes.size, len(self.languages)))
        for size, grams in enumerate(self.grams, 1):
            own, weight = grams.values
            # the first space is only a context, and the last character is none
            grams.add_to(total, number, hashes[size].take(places), own + weight)
            grams.add_to(total, text, hashes[size].take(ends - sizes + 1), -own)
            grams.add_to(total, text, hashes[size].take(ends), -weight)
        return -self.floors - total / (sizes - 1)[:, None]


def fit_language(tables: list[dict[str, np.ndarray]], floor: float) -> tuple[float, list[tuple[np.ndarray, np.ndarray]]]:
    """Interpolated Kneser-Ney probabilities of one language from its counts.

    Returns the log-probability of a character that the language lacks, and for each length
    the n-grams with the two values that :class:`Models` keeps.
    """
    shorter, known, found = np.full(1, floor), np.zeros(1, np.uint64), []
    for table in tables:
        contexts, place = np.unique(table["context"], return_inverse=True)
        total = np.bincount(place, table["count"], contexts.size)
        weights = np.log(DISCOUNT * np.bincount(place, minlength=contexts.size) / np.maximum(total, 1))
        less = weights[place] + shorter[np.searchsorted(known, table["rest"])]
        known, shorter = table["gram"], np.log((table["count"] - DISCOUNT) / total[place] + np.exp(less))
        found.append((contexts, weights, known, shorter - less))
    if not known.size:
        return floor, []
    grams = []
    for size, (_, _, gram, own) in enumerate(found, 1):
        contexts, weights = found[size][:2] if size < len(found) else (gram[:0], own[:0])
        hashes = np.union1d(gram, contexts)
        values = np.zeros((2, hashes.size), np.float32)
        values[0, np.searchsorted(hashes, gram)] = own
        values[1, np.searchsorted(hashes, contexts)] = weights
        grams.append((hashes, values))
    return floor + float(found[0][1][0]), grams


def fit_models(counts: dict[str, list[dict[str, np.ndarray]]]) -> Models:
    """The models of all languages from each one's counts."""
    languages = sorted(counts)
    characters = max([1, *(tables[0]["gram"].size for tables in counts.values())])
    fitted = [fit_language(counts[language], float(-np.log(characters + 1))) for language in languages]
    grams = []
    for size in range(ORDER):
        parts = [(i, *found[size]) for i, (_, found) in enumerate(fitted) if found]
        if parts:
            owners = np.concatenate([np.full(hashes.size, i, np.int32) for i, hashes, _ in parts])
            grams.append(HashArray(np.concatenate([p[1] for p in parts]), owners, np.concatenate([p[2] for p in parts], axis=1)))
    return Models(languages, grams, np.array([floor for floor, _ in fitted]), np.full(len(languages), np.inf))


def train(labelled: DataFrame, docs_per_language: int = 1_000, accepted: float = 0.995) -> Models:
    """Fit on about ``docs_per_language`` documents of each ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Documents are chosen by hash, so reruns agree.  A tenth of them is held back to
    set the highest cross-entropy that is accepted, which all but ``1 - accepted`` of
    them keep.  Rows without text or language are left out.  What reaches the driver is
    bounded by the number of languages and the sample.
    """
    usable = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("hash"))
    sizes = usable.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    chosen = usable.join(F.broadcast(sizes), "lang")
    chosen = chosen.where(F.pmod("hash", F.lit(1_000_003)) < F.col("share") * 1_000_003)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hash", kind="stable")
        held = max(1, len(rows) // 10)
        texts = rows["text"].tolist()
        held_texts = [codes.tobytes() for codes in map(letters, texts[:held]) if codes.size > 20]
        packed = pickle.dumps((count_grams(texts[held:] or texts), held_texts), protocol=5)
        return pd.DataFrame({"lang": rows["lang"].iloc[:1].tolist(), "packed": [packed]})

    found = chosen.groupBy("lang").applyInPandas(count, "lang string, packed binary").collect()
    loaded = {row.lang: pickle.loads(bytes(row.packed)) for row in found}
    models = fit_models({lang: counts for lang, (counts, _) in loaded.items()})
    for i, language in enumerate(models.languages):
        held = [np.frombuffer(codes, np.uint32) for codes in loaded[language][1]]
        if held:
            models.limits[i] = np.quantile([models.cross_entropies([codes])[0, i] for codes in held], accepted)
    return models


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` in place of ``text``.

    ``score`` (0 to 1) says how clearly the best language wins; ``rejected`` is true if
    the text is unlike that language too.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language was learned.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in slices(batches):
            names = [UNKNOWN] * batch.num_rows
            scores, rejected = np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)
            waiting: list[tuple[int, np.ndarray]] = []

            def settle() -> None:
                if not waiting:
                    return
                entropies = models.cross_entropies([codes for _, codes in waiting])
                best = entropies.argmin(axis=1)
                for (row, codes), own, i in zip(waiting, entropies, best):
                    names[row] = models.languages[i]
                    scores[row] = 1 / np.exp((own[i] - own) * min(codes.size, 20)).sum()
                    rejected[row] = own[i] > models.limits[i]
                waiting.clear()

            chars = 0
            for row, text in enumerate(batch.column(at).to_pylist() if models.languages else []):
                codes = letters(text or "")
                if codes.size > 1:
                    waiting.append((row, codes))
                    chars += codes.size
                if chars > CHARS_AT_ONCE:
                    settle()
                    chars = 0
            settle()
            new = {"lang_pred": pa.array(names), "score": pa.array(scores), "rejected": pa.array(rejected)}
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *new.values()], [*rest.schema.names, *new])

    schema = docs.drop("text").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.mapInArrow(run, schema)


def is_held_out() -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    docs = read_documents(spark, tables_dir)
    models = train(docs.where(~is_held_out()).select("doc_id", "text", "lang"))
    held_out = F.coalesce(is_held_out(), F.lit(False)).alias("held_out")
    return identify(docs.select("doc_id", held_out, "text"), models)
