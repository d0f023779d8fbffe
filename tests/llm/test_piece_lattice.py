"""Piece encoding against a plain search for the best path over whole texts."""

from __future__ import annotations

import math

from sentencepiece import SentencePieceProcessor

from tidelog.llm import piece_lattice
from tidelog.llm.tokenizing import tokenizer_path

from .rows import odd_rows

UNKNOWN = -1e6


def best_score(text, pieces, longest):
    """The largest total score of pieces that spell the text; a character without a piece costs ``UNKNOWN``."""
    best = [0.0] + [-math.inf] * len(text)
    for end in range(1, len(text) + 1):
        for begin in range(max(0, end - longest), end):
            score = pieces.get(text[begin:end], UNKNOWN if end - begin == 1 else None)
            if score is not None:
                best[end] = max(best[end], best[begin] + score)
    return best[-1]


def test_whole_texts_take_the_best_path(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    spelled = [model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())]
    ordinary = [i for i in range(len(spelled)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces = {spelled[i]: model.get_score(i) for i in ordinary}
    longest = max(map(len, pieces))
    texts = {i: t for i, t, *_ in odd_rows() if t and len(t) < 3000}
    texts |= {20: "https://www.example.org/international/organisation/representatives?name=informationtechnology&page=understanding" * 3,
              21: "donaudampfschifffahrtsgesellschaft" * 8, 22: "これは空白のない長い文章です" * 9, 23: "x" * 700, 24: " " * 90 + "a", 25: "f();\r\n\t});\r\n🙂🙂"}
    found = piece_lattice.encode(spark.createDataFrame(list(texts.items()), "id long, text string"), path)
    for r in found.collect():
        raw = b"".join(bytes([int(spelled[i][3:5], 16)]) if model.is_byte(i) else spelled[i].encode() for i in r["ids"])
        assert raw.decode() == texts[r["id"]]
        unknown = sum(c not in pieces for c in texts[r["id"]])
        score = sum(model.get_score(i) for i in r["ids"] if not model.is_byte(i)) + UNKNOWN * unknown
        assert math.isclose(score, best_score(texts[r["id"]], pieces, longest), rel_tol=1e-9), r["id"]


def test_substrings_reach_as_far_as_pieces_do(spark):
    pieces = spark.createDataFrame([("a", 0, -1.0), ("ab", 1, -2.0), ("abcde", 2, -3.0)], "piece string, id int, score double")
    made = piece_lattice.candidates(spark.createDataFrame([("zzzzzzabcdefgh",)], "word string"), pieces).collect()
    assert {r["piece"] for r in made} >= {"a", "ab", "abc", "abcd", "abcde"}
    assert all(r["size"] <= (5 if r["begin"] == 7 else 2) for r in made)
