"""Small documents that the tests build, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone the of and bridge keeper night lantern über señal 東京 under mit license apache version cc by nc 2".split()


def documents(seed: int = 7, number: int = 60) -> list[tuple]:
    """Invented texts with shared lines, copies, repeated rows, nulls, empty and long texts."""
    pick = random.Random(seed)

    def line(words: int) -> str:
        return " ".join(pick.choice(WORDS) for _ in range(words)).capitalize() + "."

    shared = [line(12) for _ in range(4)]
    rows = []
    for i in range(number):
        lines = [pick.choice(shared) if pick.random() < 0.3 else line(pick.randrange(1, 25)) for _ in range(pick.randrange(1, 9))]
        rows.append((i * 3, "\n".join(lines), pick.choice(["en", "de", None]), pick.choice(["a", "b", "B", None])))
    texts = [None, "", " \t\n", "\x00  odd\r\nspaces\x0b", "ab" * 900, "x y z " * 700, rows[0][1], rows[0][1] + " End.", "İ K ſ"]
    rows += [(1000 + i, text, "en", "a") for i, text in enumerate(texts)]
    rows += [rows[1], rows[1], (None, rows[2][1], None, None), (4, "Another text with a known id.", "de", "b")]
    return [(*row, len(row[1]) if row[1] else None) for row in rows]


def by_row(rows) -> list[tuple]:
    """Rows in an order that doesn't depend on Spark."""
    return sorted(map(tuple, rows), key=repr)
