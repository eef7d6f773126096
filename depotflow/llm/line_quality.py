"""Line-first quality rules: clean a text line by line, then judge what is left.

A short line fails if it doesn't end like a sentence or if it is boilerplate.  A long
one, which may be a whole text, passes if it is mostly running words.  Navigation (a row
of short links between separators) fails at any length.  Failing lines are removed.  A
document is rejected if that takes too much of its text, if it has too few words, or if
too many of its words stand in windows that it repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.llm.corpus import read_documents, slices, utf8_texts

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Marks that end sentences, by script: Latin and Greek, Armenian, Arabic and Urdu, Syriac,
#: Indic, Tibetan, Burmese, Ethiopic, Khmer, Mongolian, Chinese and Japanese.
MARKS = ".!?:;…" "։" "؟۔؛" "܀܁܂" "।॥" "།༎" "၊။" "።፧፨" "។៕" "᠃᠉" "。！？｡．：；"
CLOSING = r"""\s"'”’»›“)\]」』）】》〉"""
SENTENCE_END = re.compile(rf"[{MARKS}][{CLOSING}]*$")
SENTENCE_INSIDE = re.compile(rf"[{MARKS}][{CLOSING}]*\s")
#: Thai and Lao sentences end without a mark.
UNMARKED_END = re.compile(rf"[\u0E00-\u0EFF][{CLOSING}]*$")
#: A word with nothing but punctuation around it.
RUNNING_WORD = re.compile(r"""(?<!\S)["'“‘„«‹(\[¿¡-]*[^\W\d_][^\s#*$%&|<>{}=~^@\\]*(?!\S)""")
#: Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, Japanese, Chinese.
UNSPACED = re.compile(r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]")
UNSPACED_LETTERS = 3
SEPARATORS = re.compile(r"[|•»›·]")
BOILERPLATE = re.compile(
    r"cookie policy|privacy policy|terms of (use|service)|all rights reserved|enable javascript"
    r"|subscribe to our|sign up for our|click here|skip to (main )?content|share on (facebook|twitter)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Limits:
    """When a document is rejected."""

    min_words: int = 20
    window_words: int = 8
    #: Largest percentage of words in repeated windows.
    max_repeated_percent: int = 30
    #: Largest share of a text's word characters that removed lines may take.
    max_lost: float = 0.5
    #: Separators that make a line navigation, unless this many words stand between them.
    min_separators: int = 3
    words_between: int = 5
    #: Running words that make a line long, and fewer that do if a sentence ends among them.
    long_line: int = 20
    long_sentences: int = 10


def unspaced_words(text: str) -> int:
    """About how many words a text has in scripts that put no spaces between them."""
    return 0 if text.isascii() else len(UNSPACED.findall(text)) // UNSPACED_LETTERS


def running_words(line: str) -> int:
    """Words of a line that don't just repeat the one before; 0 if most of it is no words."""
    words = RUNNING_WORD.findall(line)
    if 2 * len(words) < len(line.split()):
        return 0
    return sum(a != b for a, b in zip(words, ["", *words])) + unspaced_words(line)


def line_passes(line: str, limits: Limits = Limits()) -> bool:
    """Whether a line that has a word is running text."""
    ends = SENTENCE_END.search(line) or UNMARKED_END.search(line)
    separators = len(SEPARATORS.findall(line))
    boilerplate = BOILERPLATE.search(line)
    if ends and separators < limits.min_separators and not boilerplate:
        return True
    words = running_words(line)
    if separators >= limits.min_separators and words < limits.words_between * (separators + 1):
        return False
    if words >= limits.long_line:
        return True
    return not boilerplate and bool(ends or words >= limits.long_sentences and SENTENCE_INSIDE.search(line))


def repeated_window_words(words: list[bytes], size: int) -> int:
    """Words covered by runs of ``size`` words that occur at least twice in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, len(words))
    codes = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(31)
    windows = np.zeros(n, np.uint64)
    for i in range(size):
        windows = windows * np.uint64(0xD6E8FEB86659FD93) + codes[i : i + n]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    twice = order[np.r_[False, same] | np.r_[same, False]]
    steps[twice] += 1
    steps[twice + size] -= 1
    return int((np.cumsum(steps) > 0).sum())


def assess(text: bytes, limits: Limits = Limits()) -> tuple[int, int, int, int, int, bool, bool, str | None]:
    """Counts, verdicts and cleaned text of one UTF-8 text.

    The cleaned text is None where no line was removed.  The counts know only words
    between white space; the last verdict also counts words that are written without.
    """
    words = text.split()
    word_bytes = text.translate(None, WHITE_SPACE)
    chars = len(word_bytes) - np.count_nonzero((np.frombuffer(word_bytes, np.uint8) & 0xC0) == 0x80)
    symbols = len(word_bytes) - len(word_bytes.translate(None, SYMBOLS))
    lines = text.split(b"\n")
    seen: set[bytes] = set()
    repeats, kept, lost = 0, [], 0
    for line in lines:
        if not line or line.isspace():
            kept.append(line)
            continue
        repeats += line in seen
        seen.add(line)
        if line_passes(line.decode("utf-8", "replace"), limits):
            kept.append(line)
        else:
            lost += len(line.translate(None, WHITE_SPACE))
    repeated = repeated_window_words(words, limits.window_words)
    few, repeating = len(words) < limits.min_words, 100 * repeated > limits.max_repeated_percent * len(words)
    failed = few or repeating
    if few:
        few = len(words) + unspaced_words(text.decode("utf-8", "replace")) < limits.min_words
    keep = not few and not repeating and lost <= limits.max_lost * len(word_bytes)
    cleaned = b"\n".join(kept).decode("utf-8", "replace") if len(kept) < len(lines) else None
    return len(words), int(chars), symbols, repeats, repeated, failed, keep, cleaned


def assess_documents(docs: DataFrame, limits: Limits = Limits(), with_text: bool = True) -> DataFrame:
    """``docs`` with the counts, verdicts and cleaned text of every row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``cleaned`` (null where the text
    stays as it is).  If ``docs`` has columns of those names, the new ones take their
    place.  A null or empty text has no words and is rejected.  ``with_text=False``
    leaves out ``text`` and ``cleaned``.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = dict.fromkeys(counts, T.LongType())
    added |= {"base_failed": T.BooleanType(), "kept": T.BooleanType(), "cleaned": T.StringType()}
    docs = docs.drop(*added)
    types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(zip(*(assess(text, limits) for text in utf8_texts(batch.column(at)))))
            new = [pa.array(x, t) for x, t in zip(found or [[]] * len(types), types)]
            rows = pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])
            yield rows if with_text else rows.drop_columns(["text", "cleaned"])

    fields = [*docs.schema.fields, *(T.StructField(name, kind) for name, kind in added.items())]
    return docs.mapInArrow(run, T.StructType([f for f in fields if with_text or f.name not in ("text", "cleaned")]))


def clean_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, without their failing lines; same columns as ``docs``."""
    own = {name: f"own {name}" for name in docs.columns if name != "text"}  # apart from the columns of the verdict
    judged = assess_documents(docs.withColumnsRenamed(own), limits).where("kept")
    text = F.coalesce("cleaned", "text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return judged.select(*(new[c].alias(c) if c in new else F.col(own[c]).alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; only words between white space count towards the fewest allowed."""
    judged = assess_documents(read_documents(spark, tables_dir).select("doc_id", "text"), with_text=False)
    return judged.withColumn("kept", F.col("kept") & ~F.col("base_failed"))
