"""Token alignment against sets of overlapping byte ranges."""

from __future__ import annotations

import base64
import random
from collections import Counter
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidelog.llm import token_alignment as A
from tidelog.llm.tokenizing import tokenizer_path

from .rows import frame, odd_rows


def ranges(sizes):
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


def plain_groups(a, b):
    """Indexes of both sides between offsets where both end."""
    common = {e for _, e in a} & {e for _, e in b}

    def split(side):
        group = []
        for i, (_, end) in enumerate(side):
            group.append(i)
            if end in common:
                yield group
                group = []

    return zip(split(a), split(b))


def overlaps(a, b):
    return [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x[0] < y[1] and y[0] < x[1]]


def test_groups_and_links_of_random_cuts():
    r = random.Random(4)
    for length in [*range(1, 40), 300]:
        for share in (0.1, 0.5, 0.95):
            shared = [r.random() < share for _ in range(length - 1)]
            sides = [[i for i in range(1, length) if shared[i - 1] or r.random() < 0.2] + [length] for _ in "ab"]
            found = A.align(*(np.array(s) for s in sides))
            a, b = (list(zip([0, *s], s)) for s in sides)
            groups = list(plain_groups(a, b))
            assert [sorted(np.flatnonzero(found.group_a == g)) for g in range(len(groups))] == [g[0] for g in groups]
            assert [sorted(np.flatnonzero(found.group_b == g)) for g in range(len(groups))] == [g[1] for g in groups]
            assert sorted(zip(found.link_a.tolist(), found.link_b.tolist())) == overlaps(a, b)


def expected(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    with open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as ranks:  # the same vocabulary, with each token's bytes
        spelled = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks)}
    pieces = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    links, rows = Counter(), {}
    for key, text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        bytes_a = [spelled[i] for i in a]
        bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows[key] = None
            continue
        x, y = ranges([len(t) for t in bytes_a]), ranges([len(t) for t in bytes_b])
        groups = list(plain_groups(x, y))
        found = [(a[i], b[j]) for ga, gb in groups for i in ga for j in gb if x[i][0] < y[j][1] and y[j][0] < x[i][1]]
        links.update(found)
        name = ";".join(",".join(str(a[i]) for i in ga) + "|" + ",".join(str(b[j]) for j in gb) for ga, gb in groups)
        rows[key] = len(a), len(b), len(groups), found, sha256(name.encode()).hexdigest()
    most = {}
    for (_, b), n in links.items():
        most[b] = max(n, most.get(b, 0))
    for key, row in rows.items():
        if row is None:
            yield key, 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, n_groups, found, name = row
            yield key, n_a, n_b, n_groups, len(found), sum(links[p] == most[p[1]] for p in found), sum(links[p] for p in found), name


def test_documents_equal_plain_alignment(spark, scratch):
    more = [  # made up to hold runs of spaces, control bytes, marks of the vocabularies and characters without a piece
        (30, "  two  spaces "), (31, "\ttab\n\n  line \n"), (32, "a▁b"), (33, "<s> </s> <|endoftext|> x<|endoftext|>"), (34, "end "), (35, " "), (36, "\n"),
        (37, "日本語 テスト 🙂🙂 naïve"), (38, "a b  c　\u0085d"), (39, "x" * 3000), (40, "https://example.org/" + "a1/" * 200), (41, "nul\x00byte \x1f"), (42, "▁"),
        (43, "f();\r\n  });\r\n\r\r x\r y \x0c z"),
    ]
    rows = odd_rows() + [(i, t, "en", "x") for i, t in more]
    frame(spark, rows).withColumnRenamed("kept", "n_a").write.parquet(f"{scratch}/documents.parquet")
    got = A.document_alignments(spark, scratch)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = {r[0]: r for r in expected([r[:2] for r in rows])}
    found = {r[0]: tuple(r) for r in got.collect()}
    assert len(found) == len(rows)
    assert {k: (found[k], want[k]) for k in want if found[k] != want[k]} == {}


def test_empty_table(spark, scratch):
    frame(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert A.document_alignments(spark, scratch).count() == 0
