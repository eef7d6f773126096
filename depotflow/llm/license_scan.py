"""Find licence notices by diagonal voting.

Texts and licence templates are cut into words, and every run of three words is
hashed.  Joining a text's hashes to the templates' gives pairs of places.  Pairs of
one copied passage lie on a diagonal: the place in the text minus the place in the
template is the same for all.  Votes are counted by diagonal, neighbouring diagonals
are merged (a word more or less in the copy moves the rest by one), and a span is
accepted if it holds enough of the template within about its length, and in or beside it
the words that tell the licence from its relatives.  Where accepted spans overlap, the one
with the most votes stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.corpus import read_documents, slices, utf8_texts

GRAM_WORDS = 3
#: Bytes of text whose words are hashed at once.
BYTES_AT_ONCE = 2_000_000
#: Words that tell licences apart, each with its other spellings.
TELLING = (
    ("under",),
    ("2", "v2", "gplv2"),
    ("3", "v3", "gplv3"),
    ("noncommercial", "commercial"),
    ("sharealike", "alike"),
    ("noderivatives", "noderivs", "derivatives", "derivs"),
    ("lesser",),
    ("affero",),
)
#: Words before and after a run in which telling words are looked for.
BESIDE = 3


@dataclass(frozen=True)
class Template:
    """A licence's wording.  Exact templates count only where all words stand together."""

    label: str
    text: str
    exact: bool = False
    #: Telling words that a copy must have.
    needs: tuple[str, ...] = ()


PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

#: Opening words of common licences and of the notices that name them.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License", needs=("2",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("gpl-3", "licensed under the GNU General Public License, version 3", needs=("under", "3")),
    Template("gpl-2", "licensed under the GNU General Public License, version 2", needs=("under", "2")),
    Template("gpl", "licensed under the GNU General Public License", needs=("under",)),
    Template("lgpl", "licensed under the GNU Lesser General Public License", needs=("under", "lesser")),
    Template("agpl", "licensed under the GNU Affero General Public License", needs=("under", "affero")),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", needs=("lesser",)),
    Template("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", needs=("affero",)),
    Template("gpl-2", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation", needs=("2",)),
    Template("gpl-3", "under the terms of the GNU General Public License version 3 as published by the Free Software Foundation", needs=("3",)),
    Template("gpl-2", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License", needs=("2",)),
    Template("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", needs=("3",)),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", needs=("2",)),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike 4.0 International License", needs=("sharealike",)),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution NonCommercial 4.0 International License", needs=("noncommercial",)),
    Template("cc-by-nd", "licensed under a Creative Commons Attribution NoDerivatives 4.0 International License", needs=("noderivatives",)),
    Template("cc-by-nc-sa", "licensed under a Creative Commons Attribution NonCommercial ShareAlike 4.0 International License", needs=("noncommercial", "sharealike")),
    Template("cc-by-nc-nd", "licensed under a Creative Commons Attribution NonCommercial NoDerivatives 4.0 International License", needs=("noncommercial", "noderivatives")),
)

#: Labels of the identifiers that name a licence in one line of a source file.
IDENTIFIERS = {
    "MIT": "mit", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "ISC": "isc", "Unlicense": "unlicense",
    "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "AGPL-3.0": "agpl", "MPL-2.0": "mpl-2",
    "CC-BY-4.0": "cc-by", "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-ND-4.0": "cc-by-nd",
    "CC-BY-NC-SA-4.0": "cc-by-nc-sa", "CC-BY-NC-ND-4.0": "cc-by-nc-nd",
}
SHORT_NOTICES = (
    *(Template(label, f"SPDX-License-Identifier: {name}") for name, label in IDENTIFIERS.items()),
    *(Template(label, name) for name, label in IDENTIFIERS.items() if name.startswith("CC-BY")),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd", "CC BY-ND"),
)

#: Word characters (digits, letters, all bytes beyond ASCII) as themselves, A-Z lower-cased, all others as 0.
WORD_BYTES = np.array([ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 0 for b in range(128)] + list(range(128, 256)), np.uint64)
BASE, STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2 to the 64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's begin, with the end of the last."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    letters = WORD_BYTES[joined]
    inside = letters > 0
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    if not starts.size:
        return np.zeros(0, np.uint64), bounds
    up, down = powers(1 << max(21, int(joined.size).bit_length()))
    word = np.add.reduceat(letters * up[: joined.size], starts) * down[starts]
    return word ^ (word >> np.uint64(32)), bounds


@lru_cache(maxsize=1)
def telling_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the telling words, and the bit of each."""
    bits = {word: 1 << i for i, spellings in enumerate(TELLING) for word in spellings}
    hashes, _ = word_hashes([word.encode() for word in bits])
    order = np.argsort(hashes)
    return hashes[order], np.array(list(bits.values()), np.int32)[order]


def telling_beside(word: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Bits of the telling words in or beside the gram that starts at each word; ``text`` numbers the words' texts."""
    known, bits = telling_hashes()
    place = np.minimum(np.searchsorted(known, word), known.size - 1)
    hit = np.flatnonzero(known[place] == word)
    beside = np.zeros(word.size, np.int32)
    for step in range(1 - size - BESIDE, BESIDE + 1):
        to = hit + step
        inside = (to >= 0) & (to < word.size)
        inside[inside] = text[to[inside]] == text[hit[inside]]
        beside[to[inside]] |= bits[place[hit[inside]]]
    return beside


def gram_hashes(texts: Sequence[bytes], size: int = GRAM_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words and of grams of each text; of all grams in order the hashes, and the telling words beside them."""
    word, bounds = word_hashes(texts)
    words = np.diff(bounds)
    grams = np.maximum(words - size + 1, 0)
    hashes = np.zeros(max(word.size - size + 1, 0), np.uint64)
    for i in range(size):
        hashes = hashes * STEP + word[i : i + hashes.size]
    hashes ^= hashes >> np.uint64(29)
    text = np.repeat(np.arange(words.size), words)
    whole = np.flatnonzero(np.arange(hashes.size) + size <= bounds[text[: hashes.size] + 1])
    return words, grams, hashes[whole].view(np.int64), telling_beside(word, text, size)[whole]


def rolling_grams(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, n_words, grams)``: hash and telling words of all runs of words of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = list(utf8_texts(batch.column(2)))
            cuts = np.cumsum([0, *map(len, texts)]) // BYTES_AT_ONCE
            edges = [*np.flatnonzero(np.r_[True, cuts[1:-1] != cuts[:-2]]), len(texts)]
            for a, b in zip(edges, edges[1:]):
                words, grams, hashes, telling = gram_hashes(texts[a:b])
                found = pa.StructArray.from_arrays([pa.array(hashes), pa.array(telling)], ["gram", "telling"])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(grams)], pa.int32()), found)
                columns = [*batch.slice(a, b - a).columns[:2], pa.array(words, pa.int64()), lists]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_words", "grams"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "row long, doc_id long, n_words long, grams array<struct<gram: long, telling: int>>")


def template_places(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row per run of words of each template; the table is as small as the templates."""
    rows = []
    for number, template in enumerate(templates):
        (words,), (grams,), hashes, _ = gram_hashes([template.text.encode()])
        if not grams:
            raise ValueError(f"a template needs {GRAM_WORDS} words or more: {template.text!r}")
        needs = sum(1 << i for i, (word, *_) in enumerate(TELLING) if word in template.needs)
        rows += [(h, number, place, int(grams), int(words), template.label, template.exact, needs) for place, h in enumerate(hashes.tolist())]
    return spark.createDataFrame(rows, "gram long, template int, place int, n_grams int, length int, label string, exact boolean, needs int")


def license_spans(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES + SHORT_NOTICES, gap: int = 3, least: float = 0.6) -> DataFrame:
    """Accepted spans of every document, and one row without a span for each document that has none.

    Returns ``(row, doc_id, n_words, label, exact, first_word, share)``; ``row`` numbers
    the rows of ``docs``, so repeated rows stay apart.  ``gap`` is how far merged
    diagonals may lie apart, ``least`` the smallest share of a template that counts.
    """
    grams = rolling_grams(docs).select("row", "doc_id", "n_words", F.posexplode_outer("grams").alias("at", "found"))
    grams = grams.select("row", "doc_id", "n_words", "at", "found.gram", "found.telling")
    places = F.broadcast(template_places(docs.sparkSession, templates))
    pairs = grams.join(places, "gram", "left").where("template is not null or at = 0 or at is null")
    template = ["template", "n_grams", "length", "label", "exact", "needs"]
    diagonals = pairs.groupBy("row", "doc_id", "n_words", *template, (F.col("at") - F.col("place")).alias("diagonal"))
    diagonals = diagonals.agg(F.count("place").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"), F.bit_or("telling").alias("telling"))
    order = Window.partitionBy("row", "template").orderBy("diagonal", "first")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > gap)
    merged = diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
    spans = merged.groupBy("row", "doc_id", "n_words", *template, "span")
    spans = spans.agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"), F.bit_or("telling").alias("telling"))
    share = F.least(F.col("votes") / F.col("n_grams"), F.lit(1.0))
    length = F.col("last") - F.col("first") + GRAM_WORDS
    fits = F.when(F.col("exact"), F.col("votes") == F.col("n_grams")).otherwise((share >= least) & (length <= 1.5 * F.col("length")))
    fits &= F.col("telling").bitwiseAND(F.col("needs")) == F.col("needs")
    span = F.struct((-F.col("votes")).alias("order"), (-F.bit_count("needs")).alias("then"), "first", "last", "label", "exact", share.alias("share"))
    found = spans.groupBy("row", "doc_id", "n_words").agg(F.collect_list(F.when(fits, span)).alias("spans"))
    found = found.select("row", "doc_id", "n_words", F.explode_outer(best_spans(F.col("spans"))).alias("span"))
    columns = {"label": "label", "exact": "exact", "first_word": "first", "share": "share"}
    found = found.select("row", "doc_id", "n_words", *(F.col(f"span.{c}").alias(n) for n, c in columns.items()))
    return found.withColumn("first_word", F.col("first_word").cast("long"))


def best_spans(spans: Column) -> Column:
    """All exact spans, and of the others those that overlap none with more votes, or as many and more telling words."""
    others = F.array_sort(F.filter(spans, lambda x: ~x["exact"]))

    def add(kept: Column, x: Column) -> Column:
        taken = F.exists(kept, lambda y: (y["first"] < x["last"] + GRAM_WORDS) & (x["first"] < y["last"] + GRAM_WORDS))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(x)))

    return F.concat(F.filter(spans, lambda x: x["exact"]), F.aggregate(others, F.filter(others, lambda x: F.lit(False)), add))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document: places of the exact phrases, and labels from all templates."""
    spans = license_spans(read_documents(spark, tables_dir))
    phrase = F.col("exact")

    def joined(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
    return found.drop("row")
