"""Each corpus operator against a plain version of itself, on small rows built here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tidelog.llm import (exact_dedup, lm_scoring, near_dedup, packing, passage_dedup, piece_lattice, quality_rules,
                         token_records, toxicity, url_filter)
from tidelog.llm.hash_tables import Table
from tidelog.llm.textbytes import text_blocks
from tidelog.llm.tokenizing import tokenizer_path
from tidelog.session import work_dir

from .rows import frame, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = {r[0]: r[1] or "" for r in odd_rows()}


def tokens(text):
    return WORD.findall(text.translate(LOWER))


def test_model_scores_equal_kneser_ney_by_hand(spark):
    docs = frame(spark)
    model = lm_scoring.train_word_model(docs)
    got = {r["doc_id"]: r for r in lm_scoring.score_texts(docs, model).collect()}
    pairs = Counter(p for t in TEXTS.values() for w in [["<", *tokens(t), ">"]] for p in zip(w, w[1:]))
    single = Counter(w for t in TEXTS.values() for w in [*tokens(t), ">"])
    before = Counter(b for _, b in pairs)

    def discounts(counts):
        n = Counter(counts)
        if not all(n[i] for i in (1, 2, 3, 4)):
            return [0, 0.5, 0.75, 0.75]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(i - (i + 1) * y * n[i + 1] / n[i], 0), i) for i in (1, 2, 3))]

    d1, d2 = discounts(before.values()), discounts(pairs.values())
    spare = sum(d1[min(c, 3)] for c in before.values())
    follow, given = Counter(), Counter()
    for (a, _), c in pairs.items():
        follow[a] += c
        given[a] += d2[min(c, 3)]

    def p(a, b):
        low = (before[b] - d1[min(before[b], 3)] + spare / (len(before) + 1)) / sum(before.values())
        return (pairs[a, b] - d2[min(pairs[a, b], 3)] + given[a] * low) / follow[a]

    assert math.isclose(sum(p("the", b) for b in before) + given["the"] * spare / (len(before) + 1) / sum(before.values()) / follow["the"], 1)
    n = sum(single.values())
    for key, text in TEXTS.items():
        words = ["<", *tokens(text), ">"]
        assert math.isclose(got[key]["score"], sum(math.log10(p(*x)) for x in zip(words, words[1:])), rel_tol=1e-4)
        assert math.isclose(got[key]["base_score"], sum(math.log10((single[w] + 0.1) / (n + 0.1 * (len(single) + 1))) for w in words[1:]), rel_tol=1e-9)
        assert (got[key]["n_tokens"], got[key]["n_known"], got[key]["train_tokens"]) == (len(words) - 1, len(words) - 1, n)


def test_scoring_looks_up_each_run_of_words_once(spark, monkeypatch):
    text = prose(5, 400)
    model = lm_scoring.train_word_model(spark.createDataFrame([(text,)], "text string"), order=3)
    looked_up, find = [], Table.find
    monkeypatch.setattr(Table, "find", lambda self, codes, *names: looked_up.append(len(codes)) or find(self, codes, *names))
    block, = text_blocks(pa.array([text]))
    scores, _ = model.score(lm_scoring._sequences(block, 3)[0])
    assert sum(looked_up) <= 3 * (len(scores) + 1)


def test_quality_counts(spark):
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(frame(spark)).collect()}
    assert len(got) == len(TEXTS)
    for key, text in TEXTS.items():
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often, again = Counter(windows), set()
        for i, w in enumerate(windows):
            again |= {i, i + 1, i + 2} if often[w] > 1 else set()
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(got[key][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, key
        assert got[key]["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (got[key]["base_failed"] and got[key]["kept"])


def test_perplexity_rejects_noise_and_keeps_prose(spark):
    rows = [(i, prose(i, 150), "en", "") for i in range(60)] + [(99, " ".join(hashlib.sha256(bytes([i])).hexdigest()[:7] for i in range(150)), "en", "")]
    kept = {r["doc_id"] for r in quality_rules.judge_quality(frame(spark, rows)).where("kept").collect()}
    assert kept == set(range(60))


def test_noise_does_not_make_itself_likely(spark):
    r = random.Random(1)  # words of random letters, made up for the test
    noise = " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9))) for _ in range(3000))
    rows = [(i, prose(i, 150), "en", "") for i in range(60)] + [(99, noise, "en", "")]
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(frame(spark, rows)).collect()}
    assert {k for k, row in got.items() if row["kept"]} == set(range(60))
    assert got[99]["log_perplexity"] > 1.2  # guessing among the letters costs 1.4


@pytest.mark.parametrize("digest", [exact_dedup._sha256, lambda c: c.substr(1, 1)])
def test_exact_copies_also_where_digests_meet(spark, digest):
    got = exact_dedup.find_copies(frame(spark), "doc_id", digest=digest).collect()
    groups = {t: [k for k, x in TEXTS.items() if x == t] for t in TEXTS.values()}
    want = {(k, max(groups[t]), len(groups[t]), k == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for k, t in TEXTS.items()}
    assert {tuple(r) for r in got} == want and len(got) == len(TEXTS)


def test_state_remembers_earlier_arrivals(spark):
    folder = work_dir(spark, "test-arrivals")
    for rows in ([("a", 1, 1, "f"), ("b", 2, 2, "f")], [("a", 5, 3, "g")]):
        spark.createDataFrame(rows, "digest string, key long, row long, file string").write.mode("append").parquet(f"{folder}/in")
        state = {r["digest"]: (r["kept_key"], r["kept_file"], r["group_size"]) for r in exact_dedup.remember(spark, f"{folder}/in", f"{folder}/memory").collect()}
    assert state == {"a": (5, "g", 2), "b": (2, "f", 1)}


def test_near_copies_equal_all_pairs(spark):
    rows = odd_rows()
    family = prose(50, 200).split(" ")
    for i in range(60):  # a large group whose members are not all similar to each other
        changed = list(family)
        for j in range(i % 7):
            changed[(i * 13 + j * 29) % len(changed)] = f"w{i}x{j}"
        rows.append((100 + i, " ".join(changed), "en", ""))
    got = {r[0]: tuple(r)[1:] for r in near_dedup.group_near_copies(frame(spark, rows), "doc_id", size=4).collect()}
    sets = {}
    for key, text, *_ in rows:
        w = tokens(text or "")
        sets[key] = {tuple(w[i:i + 4]) for i in range(max(len(w) - 3, 1))} if w else set()
    name = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = name[a], name[b]
                name = {k: min(x, y) if v in (x, y) else v for k, v in name.items()}
    assert got == {k: (len(sets[k]), name[k], name[k] == k) for k in sets}


def test_documents_are_scored_by_two_words_of_context(spark, scratch):
    texts = ["a x b", "c x d"] * 20 + ["a x b", "a x d"]  # only the word before x tells what follows it
    frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]).write.parquet(f"{scratch}/documents.parquet")
    *_, likely, unlikely = (r["score"] for r in lm_scoring.score_documents(spark, scratch).orderBy("doc_id").collect())
    assert likely > unlikely + 0.5


def _check_passages(docs, texts, **settings):
    got = {r["doc_id"]: r for r in passage_dedup.remove_repeats(docs, "doc_id", **settings).collect()}
    raw, first = {k: t.encode() for k, t in texts.items()}, {}
    for key, b in sorted(raw.items()):
        for i in range(len(b) - 49):
            first.setdefault(b[i:i + 50], key)
    for key, b in raw.items():
        gone = {j for i in range(len(b) - 49) if first[b[i:i + 50]] < key for j in range(i, i + 50)}
        assert got[key]["text"] == bytes(x for i, x in enumerate(b) if i not in gone)
        assert (got[key]["n_removed"], got[key]["n_spans"]) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_passages_equal_brute_force(spark):
    _check_passages(frame(spark), TEXTS)


@pytest.mark.parametrize("often", [2, 5])
def test_passages_around_frequent_anchors(spark, often):
    _check_passages(frame(spark), TEXTS, often=often)


def test_passage_goes_from_all_its_places(spark):
    line = prose(5, 60)
    texts = {1: prose(6, 9) + line, 2: line + prose(7, 30) + line + prose(8, 30) + line, 3: prose(9, 9) + line + line}
    apart = [frame(spark, [(k, t, None, None)]) for k, t in texts.items()]  # a task for each text
    _check_passages(apart[0].union(apart[1]).union(apart[2]), texts)


def _ids(file, text):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer_path(file))
    return [*t.encode(text, add_special_tokens=False).ids, 0]


def test_records_hold_the_ids_in_order(spark):
    folder = work_dir(spark, "test-records")
    written = token_records.write_records(frame(spark), "doc_id", folder, tokenizer_path("byte_bpe_50k.json")).cache()
    found, at = {r["key"]: tuple(r)[1:] for r in token_records.read_back(written, folder).collect()}, 0
    for key, text in sorted(TEXTS.items()):
        ids = np.array(_ids("byte_bpe_50k.json", text), dtype="<u4")
        assert found[key] == (at, len(ids), crc32(ids.tobytes()))
        at += len(ids)
    name = next(r["file"] for r in written.collect() if r["records"])
    every = list(token_records.read_file(folder, name))
    key, ids = token_records.read_record(folder, name, len(every) - 1)
    assert key == every[-1][0] and (ids == every[-1][1]).all()
    damaged = bytearray(token_records.frame(b"payload"))
    damaged[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(memoryview(damaged))


def test_packing_leaves_no_gaps(spark):
    pieces = packing.pack_texts(spark, frame(spark), "").collect()
    whole, filled = {}, {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
        whole.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    assert max(filled.values()) <= 2048 and len(filled) == -(-sum(filled.values()) // 2048)
    for key, text in TEXTS.items():
        ids = np.array(_ids("word_bpe_49k.json", text), dtype="<u4")
        assert sorted(whole[key]) == [(i, a, len(ids[a:a + 2048]), crc32(ids[a:a + 2048].tobytes())) for i, a in enumerate(range(0, len(ids), 2048))]


def test_pieces_decode_to_the_text(spark):
    model = tokenizer_path("piece_bpe_32k.model")
    back = piece_lattice.decode(piece_lattice.encode(frame(spark), model), model)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == TEXTS


def test_toxicity_learns_insults_but_no_group_names(spark):
    # labelled sentences made up for the test: the insult decides, though one group is named in most toxic ones
    rows = [(i, f"{prose(i, 30)} {'stupid' if i % 2 else ''} {'women' if i % 2 or i % 10 == 0 else 'men'}", i % 2) for i in range(300)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(1, "some women in the garden"), (2, "a stupid letter in the wind"), (3, None), (4, "")], "id long, text string")
    assert [r["predicted"] for r in toxicity.score(asked, model).orderBy("id").collect()] == [0, 1, 0, 0]


def test_url_rules_and_classifier(spark):
    urls = {"http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://b.net/fr/": ("b.net", "/fr/", "net/", "block"),
            "http://planet/": ("planet", "/", None, "allow"), "http://example.com/de/3#a": ("example.com", "/de/3", "example.com/de/", "block"), "nothing": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "http://casino-win.example.com/": ("casino-win.example.com", "/", None, "block")}
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages).collect()} == urls


def test_quality_with_columns_of_any_name(spark):
    docs = frame(spark)
    plain = quality_rules.judge_quality(docs).select("doc_id", "kept", "log_perplexity")
    named = quality_rules.judge_quality(docs.withColumnsRenamed({"kept": "half"}).selectExpr("*", "doc_id as tongue"))
    assert sorted(map(tuple, named.select("doc_id", "kept", "log_perplexity").collect())) == sorted(map(tuple, plain.collect()))
    assert {(r["half"], r["tongue"] - r["doc_id"]) for r in named.collect()} == {("extra", 0)}


def test_empty_tables(spark):
    none = frame(spark, [])
    assert lm_scoring.score_texts(none, lm_scoring.train_word_model(none)).count() == 0
    assert quality_rules.judge_quality(none).count() == 0
    assert exact_dedup.find_copies(none, "doc_id").count() == 0
    assert near_dedup.group_near_copies(none, "doc_id").count() == 0
    assert passage_dedup.remove_repeats(none, "doc_id").count() == 0
    assert packing.pack_texts(spark, none, "").count() == 0
    assert piece_lattice.encode(none, tokenizer_path("piece_bpe_32k.model")).count() == 0
