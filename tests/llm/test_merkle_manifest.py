"""The manifest against a tree that is hashed level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tidelog.llm import merkle_manifest as M


def digest(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(nodes):
    """All levels of the tree, leaves first."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 3])) for i in range(0, len(out[-1]), 3)])
    return out


def path(tree, i):
    """What stands before and after a leaf's node in its run, for each level."""
    for nodes in tree[:-1]:
        start = i - i % 3
        yield "".join(nodes[start:i]), "".join(nodes[i + 1:start + 3])
        i //= 3


def expected(rows):
    """``(doc_id, source, lang, n_chars, text)`` to the columns of the proofs."""
    trees = {}
    leaf = lambda r: digest("".join(map(field, r)))
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(r[1], []).append(r)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: levels([leaf(r) for r in trees[s]]) for s in names}
    top = levels([built[s][-1][0] for s in names])
    for place, name in enumerate(names):
        for i, r in enumerate(trees[name]):
            steps = [*path(built[name], i), *path(top, place)]
            text = r[4]
            if text is not None and r[0] is not None and crc32(str(r[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf((*r[:4], text))
            for before, after in steps:
                node = digest(before + node + after)
            yield r[0], leaf(r), built[name][-1][0], top[-1][0], digest("".join(b + a for b, a in steps)), node, node == top[-1][0]


def rows_of(n, sources):
    """Made-up documents; some lack a text, a source or line breaks."""
    return [(i * 7 % 10_007, sources[i % len(sources)], None if i % 5 == 0 else "en", i, (None, "", "a\nb", "über " * (i % 4))[i % 4]) for i in range(n)]


@pytest.mark.parametrize("rows", [
    rows_of(1, ["a"]), rows_of(4, ["a", "b", "ä", None]), rows_of(30, ["x"]),
    rows_of(1100, ["big"] * 7 + [None, "Z", "z", "a b", ""]),
    [(1, "a", "en", 1, "x\n")] * 3 + [(None, "a", "en", 1, "y\n"), (2, "a", "en", 1, "y\n"), (2, "a", "en", 1, "z\n")],
], ids=["one row", "lone leaves", "one tree", "several rounds", "repeated and null keys"])
def test_proofs_equal_a_plain_tree(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("tree", F.lit("extra")).write.parquet(f"{scratch}/documents.parquet")
    found = M.document_proofs(spark, scratch)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows), key=str)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert M.document_proofs(spark, scratch).count() == 0


@pytest.mark.parametrize("size", [*range(1, 30), 80, 81, 82, 162, 242, 243])
def test_positions_find_every_node_of_the_log(size):
    log, nodes = M.append_log([digest(str(i)) for i in range(size)]), [digest(str(i)) for i in range(size)]
    found = 0
    for level in range(M.HEIGHT + 1):
        assert [log[M.log_position(level, i, size)] for i in range(len(nodes))] == nodes
        found += len(nodes)
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    assert found == len(log)
