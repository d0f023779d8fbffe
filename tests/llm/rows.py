"""Small corpora with odd rows, made up for the tests."""

from __future__ import annotations

import random

WORDS = "the of and to in river stone Morning letter garden wind über naïve 日本 road house lamp sea bird".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + r.choice([" ", " ", " ", ".\n", "  ", ", "]) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, one word, one very long text, copies, near copies and repeated rows."""
    base = prose(1, 120)
    rows = [(1, base), (2, base), (3, base + "one more line"), (4, None), (5, ""), (6, " \n\t "), (7, "word"), (8, prose(2, 6000)), (9, "x" * 400),
            (10, prose(3, 80) + base[:200]), (11, prose(4, 3)), (12, prose(4, 3)), (13, "  a  b  \n\n c "), (14, base.upper())]
    return [(i, t, "en" if i % 3 else None, "extra") for i, t in rows]


COLUMNS = "doc_id long, text string, lang string, kept string"


def frame(spark, rows=None):
    return spark.createDataFrame(odd_rows() if rows is None else rows, COLUMNS)
