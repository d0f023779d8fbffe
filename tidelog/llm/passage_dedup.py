"""Removes passages that an earlier document has already, keeping the first.

A passage is any run of ``length`` bytes. Sorting all suffixes of a large corpus is
out of reach, so only those are sorted that can matter:

1. Every passage contains an anchor, the 24-byte run with the smallest code among
   those it holds; equal passages have equal anchors. Anchors are counted over the
   corpus, and most occur once, which settles the passages around them.
2. The text around each repeated anchor goes to the task that owns the anchor.
   Equal pieces that meet before are sent once, with all their places in the
   earliest document; those in others are known to repeat it.
3. There the suffixes that start passages are sorted. A suffix has an earlier match
   of ``length`` bytes (its longest previous factor reaches that) exactly if, in
   this order, the nearest suffix of an earlier document before or after it agrees
   on those bytes.
4. Around an anchor that occurs very often, too many suffixes would meet in one task.
   There the smallest key of each passage is stored by the passage's 64-bit code,
   and every text looks up its own.
5. The matched stretches are stored by text in the session's shared folder, where the
   tasks that cut the texts map them; so no whole text is ever shuffled.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import table_path
from .hash_tables import BLOCKS_DDL, Table, blocks, edges, save_array, store, table
from .textbytes import Block, chain, span_codes, text_blocks
from .worker_memory import small_batches

ANCHOR = 24
#: Bytes of text around anchors that a task gathers before it sends them.
GATHER = 8 << 20
#: Suffixes that are sorted at once; those of one anchor stay together.
SORTED = 1 << 18
#: Pieces around one anchor that may meet in one task; their suffixes are then about ``SORTED``.
OFTEN = 1 << 13
#: Passages that a task gathers before it sends the smallest key of each.
PASSAGES = 1 << 19
#: Ranges of anchors for each shuffle partition: pieces weigh more than the text they come from.
FINER = 4

_PIECE = {"anchor": np.uint64, "key": np.int64, "size": np.int64, "places": np.int64}
#: Where a piece stands: the text's code and the byte, one entry for each of its ``places``.
_PLACE = {"code": np.int64, "start": np.int64}
_FIELDS = _PIECE | _PLACE
_SPAN = np.dtype([("key", np.int64), ("code", np.int64), ("start", np.int64), ("end", np.int64)])


def _anchored(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with the same anchor: its code, the text, the run's first and last start."""
    n = len(block.data) - length + 1
    none = np.zeros(0, dtype=np.int64)
    if n <= 0:
        return none.astype(np.uint64), none, none, none
    start = np.arange(len(block.data) - ANCHOR + 1)
    code = span_codes(block.data, start, start + ANCHOR, fold=False)
    least, at, reach, window = code, start, 1, length - ANCHOR + 1
    while reach < window:  # the leftmost smallest code among ever more neighbours
        step = min(reach, window - reach)
        right = least[step:] < least[:-step]
        least, at, reach = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step]), reach + step
    row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    inside = np.flatnonzero(row[:n] == row[length - 1:])
    if not len(inside):
        return none.astype(np.uint64), none, none, none
    first = np.flatnonzero(np.concatenate(([True], (at[inside][1:] != at[inside][:-1]) | (np.diff(inside) > 1))))
    last = np.concatenate((first[1:], [len(inside)])) - 1
    return least[inside[first]], row[inside[first]], inside[first], inside[last]


def _pieces(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` one after another."""
    before = np.cumsum(size) - size
    return data[np.arange(size.sum()) + np.repeat(start - before, size)]


def _joined(key: np.ndarray, code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Spans in order, those of one text that touch or overlap made one."""
    order = np.lexsort((start, code, key))
    key, code, start, end = key[order], code[order], start[order], end[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (code[1:] != code[:-1])
    texts = np.cumsum(new)
    most = np.maximum.accumulate(end + texts * (1 << 40)) - texts * (1 << 40)
    new[1:] |= start[1:] > most[:-1]
    first = np.flatnonzero(new)
    out = np.empty(len(first), dtype=_SPAN)
    out["key"], out["code"], out["start"] = key[first], code[first], start[first]
    out["end"] = np.maximum.reduceat(end, first) if len(first) else 0
    return out


def _earlier(pieces: dict[str, np.ndarray], data: np.ndarray, length: int) -> np.ndarray:
    """The spans of the pieces that a document with a smaller key has too; ``key`` is the piece's number, and they count from its start."""
    size = pieces["size"]
    starts = size - length + 1
    at = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
    piece = np.repeat(np.arange(len(size)), starts)
    suffix = np.lib.stride_tricks.sliding_window_view(data, length)[at + np.repeat(np.cumsum(size) - size, starts)].copy().view(f"S{length}").ravel()
    order = np.argsort(suffix, kind="stable")
    ordered, key = suffix[order], pieces["key"][piece[order]]
    agrees = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    first = np.minimum.reduceat(key, agrees)
    hit = order[key > np.repeat(first, np.diff(np.append(agrees, len(key))))]
    return _joined(piece[hit], np.zeros(len(hit), dtype=np.int64), at[hit], at[hit] + length)


def _placed(spans: np.ndarray, key: np.ndarray, places: np.ndarray, code: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The spans of numbered pieces at every place of each piece."""
    piece = spans["key"]
    times, begin = places[piece], (np.cumsum(places) - places)[piece]
    out = np.repeat(spans, times)
    out["key"], out["code"] = np.repeat(key[piece], times), _pieces(code, begin, times)
    shift = _pieces(start, begin, times)
    out["start"] += shift
    out["end"] += shift
    return out


def _passages(block: Block, row: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every passage of some runs: its text, start and code."""
    count = last - first + 1
    start = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    return np.repeat(row, count), start, span_codes(block.data, start, start + length, fold=False)


def _key_range(codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes in order with the smallest and the largest key of each."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(codes), 1), dtype=bool), codes[1:] != codes[:-1])))
    if not len(first):
        return codes, low, high
    return codes[first], np.minimum.reduceat(low[order], first), np.maximum.reduceat(high[order], first)


def _store_smallest_keys(texts: DataFrame, anchors_in: str, folder: str, parts: int, length: int) -> None:
    """Stores the smallest key of each passage around a very frequent anchor, if several keys have it."""

    def gather(batches):
        def flush():
            found = _key_range(*(np.concatenate(x) for x in zip(*held)))
            cuts = [0, *np.searchsorted(found[0], edges(parts)), len(found[0])]
            rows = [(part, *(x[a:b].tobytes() for x in found)) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))], names=["part", "codes", "low", "high"])

        anchors, held, size = table(anchors_in, parts), [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                anchor, *runs = _anchored(block, length)
                often = np.flatnonzero(anchors.find(anchor, "times")[0] > 2)
                if len(often):
                    row, _, code = _passages(block, *(x[often] for x in runs), length)
                    held.append((code, keys[block.first + row], keys[block.first + row]))
                    size += len(code)
                if size > PASSAGES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    def save(group: pa.Table) -> pa.Table:
        codes, low, high = _key_range(*(np.frombuffer(b"".join(group[x].to_pylist()), dtype=kind) for x, kind in (("codes", np.uint64), ("low", np.int64), ("high", np.int64))))
        for name, values in (("codes", codes), ("keys", low)):
            save_array(folder, f"{group['part'][0].as_py():05d}-{name}", values[high > low])
        return pa.table({"stored": [len(codes)]})

    sent = texts.where("key is not null").select("key", "text").mapInArrow(gather, "part int, codes binary, low binary, high binary")
    sent.groupBy("part").applyInArrow(save, "stored long").agg(F.sum("stored")).collect()


def _has_smaller(stored: Table, codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which passages a text with a smaller key has too."""
    found, part = np.zeros(len(codes), dtype=bool), np.searchsorted(stored.edges, codes, side="right")
    for p in np.unique(part).tolist():
        known = stored.array(p, "codes")
        if known is not None and len(known):
            own = np.flatnonzero(part == p)
            at = np.minimum(np.searchsorted(known, codes[own]), len(known) - 1)
            found[own] = (known[at] == codes[own]) & (stored.array(p, "keys")[at] < keys[own])
    return found


def _named(key: np.ndarray, code: np.ndarray) -> np.ndarray:
    return chain(key.view(np.uint64), code.view(np.uint64))


def _store_repeats(texts: DataFrame, folder: str, parts: int, length: int, often: int) -> None:
    """Stores which byte ranges of ``texts(key, code, text)`` a smaller key's text has too.

    ``code`` tells texts apart that share a key. The ranges of a text may overlap.
    """

    def count(batches):
        found = (_anchored(x, length)[0] for b in batches for x in text_blocks(b.column(0)))
        yield from blocks(((codes, [np.ones(len(codes))]) for codes in found), parts)

    def repeated(codes, sums):
        return {"times": np.where(sums[0] > often, 3, 2).astype(np.uint8)}, {"often": np.count_nonzero(sums[0] > often)}

    if store(texts.select("text").mapInArrow(count, BLOCKS_DDL), folder, parts, repeated, least=2).get("often"):
        _store_smallest_keys(texts, folder, f"{folder}/smallest", parts, length)

    def gather(batches):
        def flush():
            pieces = {x: np.concatenate([h[0][x] for h in held]) for x in held[0][0]}
            data = np.concatenate([h[1] for h in held])
            begin = np.cumsum(pieces["size"]) - pieces["size"]
            content = np.concatenate([h[2] for h in held])
            order = np.lexsort((pieces["key"], content))
            key = pieces["key"][order]
            first = np.flatnonzero(np.concatenate(([True], content[order][1:] != content[order][:-1])))
            later = key > np.repeat(key[first], np.diff(np.append(first, len(key))))
            again, places = order[later], np.add.reduceat((~later).astype(np.int64), first)
            known = _joined(*(pieces[x][again] for x in ("key", "code", "start")), (pieces["start"] + pieces["size"])[again])
            by_anchor = np.argsort(pieces["anchor"][order[first]], kind="stable")
            first, places = first[by_anchor], places[by_anchor]
            sent = order[first]
            cuts = [0, *np.searchsorted(pieces["anchor"][sent], edges(parts)), len(sent)]
            shares = np.linspace(0, len(known), parts + 1).astype(np.int64)
            rows = []
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                own, every = sent[a:b], _pieces(order, first[a:b], places[a:b])
                fields = {x: pieces[x][own] for x in ("anchor", "key", "size")} | {"places": places[a:b]} | {x: pieces[x][every] for x in _PLACE}
                rows.append((part, *(fields[x].tobytes() for x in _FIELDS), _pieces(data, begin[own], pieces["size"][own]).tobytes(), known[shares[part]:shares[part + 1]].tobytes()))
            return as_batch(rows)

        def as_batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))], names=["part", *_FIELDS, "data", "known"])

        anchors, held, size = table(folder, parts), [], 0
        for batch in batches:
            keys, codes = (batch.column(i).to_numpy() for i in (0, 1))
            for block in text_blocks(batch.column(2)):
                anchor, row, first, last = _anchored(block, length)
                times, = anchors.find(anchor, "times")
                frequent = np.flatnonzero(times > 2)
                if len(frequent):
                    own, start, passage = _passages(block, *(x[frequent] for x in (row, first, last)), length)
                    hit = _has_smaller(table(f"{folder}/smallest", parts), passage, keys[block.first + own])
                    own, start = own[hit], (start - block.offsets[own])[hit]
                    spans = _joined(keys[block.first + own], codes[block.first + own], start, start + length)
                    if len(spans):
                        yield as_batch([(int(passage[0] % np.uint64(parts)), *[b""] * (len(_FIELDS) + 1), spans.tobytes())])
                some = np.flatnonzero(times == 2)
                if not len(some):
                    continue
                anchor, row, first, last = (x[some] for x in (anchor, row, first, last))
                spread = last + length - first
                pieces = {"anchor": anchor, "key": keys[block.first + row], "code": codes[block.first + row], "start": first - block.offsets[row], "size": spread}
                held.append((pieces, _pieces(block.data, first, spread), span_codes(block.data, first, last + length, fold=False)))
                size += int(spread.sum())
                if size > GATHER:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    def match(group: pa.Table) -> pa.Table:
        pieces = {x: np.frombuffer(b"".join(group[x].to_pylist()), dtype=kind) for x, kind in _FIELDS.items()}
        data = np.frombuffer(b"".join(group["data"].to_pylist()), dtype=np.uint8)
        spans = np.frombuffer(b"".join(group["known"].to_pylist()), dtype=_SPAN)
        order = np.argsort(pieces["anchor"], kind="stable")
        anchor, size, begin = pieces["anchor"][order], pieces["size"][order], (np.cumsum(pieces["size"]) - pieces["size"])[order]
        heads = np.flatnonzero(np.concatenate((np.ones(min(len(anchor), 1), dtype=bool), anchor[1:] != anchor[:-1])))
        full = (np.cumsum(size - length + 1) // SORTED)[heads]
        cuts = [*heads[np.concatenate((np.ones(min(len(heads), 1), dtype=bool), full[1:] != full[:-1]))], len(order)]
        found = [_earlier({x: pieces[x][order[a:b]] for x in ("key", "size")}, _pieces(data, begin[a:b], size[a:b]), length) for a, b in zip(cuts, cuts[1:])]
        for own, a in zip(found, cuts):
            own["key"] = order[a + own["key"]]
        spans = np.concatenate((spans, *(_placed(own, *(pieces[x] for x in ("key", "places", "code", "start"))) for own in found)))
        spans = _joined(*(spans[x] for x in _SPAN.names))
        name = _named(spans["key"].copy(), spans["code"].copy())
        part = np.searchsorted(edges(parts), name, side="right").astype(np.int32)
        return pa.table({"part": part, "name": name.view(np.int64), "start": spans["start"].copy(), "end": spans["end"].copy()})

    def save(group: pa.Table) -> pa.Table:
        names, part = group["name"].to_numpy().view(np.uint64), group["part"][0].as_py()
        order = np.argsort(names)
        save_array(f"{folder}/repeats", f"{part:05d}-codes", names[order])
        save_array(f"{folder}/repeats", f"{part:05d}-ranges", np.stack((group["start"].to_numpy(), group["end"].to_numpy()), axis=1)[order])
        return pa.table({"stored": [len(names)]})

    sent = texts.where("key is not null").select("key", "code", "text").mapInArrow(gather, "part int, " + ", ".join(f"{x} binary" for x in (*_FIELDS, "data", "known")))
    found = sent.groupBy("part").applyInArrow(match, "part int, name long, start long, end long")
    found.groupBy("part").applyInArrow(save, "stored long").agg(F.sum("stored")).collect()


def remove_repeats(texts: DataFrame, key: str, text: str = "text", length: int = 50, often: int = OFTEN) -> DataFrame:
    """Every row with ``text`` as the bytes that are left (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Each byte goes that lies in a run of ``length`` bytes which also starts in a text
    with a smaller key, both as given. Null counts as empty. A text with a null key
    stays whole and removes nothing elsewhere. Anchors that occur more than ``often``
    times are settled passage by passage, with the same result. Columns named like new ones are replaced.
    """
    spark = texts.sparkSession
    folder, parts = work_dir(spark, "passages"), FINER * int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in texts.columns if c not in (text, "n_bytes", "n_removed", "n_spans")]
    content = F.coalesce(F.col(text), F.lit(""))
    coded = texts.select(*others, F.col(key).cast("long").alias("_key"), F.xxhash64(content).alias("_code"), content.alias("_text"))
    with small_batches(spark):
        _store_repeats(coded.select(F.col("_key").alias("key"), F.col("_code").alias("code"), F.col("_text").alias("text")), folder, parts, length, often)

    def cut(batches):
        stored, at = table(f"{folder}/repeats", parts), len(others)
        for batch in batches:
            names = _named(batch.column(at).fill_null(0).to_numpy(), batch.column(at + 1).to_numpy())
            left, figures = [], []
            for name, part, known, content in zip(names, np.searchsorted(stored.edges, names, side="right"), batch.column(at).is_valid(), batch.column(at + 2).cast(pa.binary())):
                content, codes = content.as_py(), stored.array(int(part), "codes") if known.as_py() else None
                ranges = np.zeros((0, 2), dtype=np.int64)
                if codes is not None:
                    first, last = np.searchsorted(codes, name, side="left"), np.searchsorted(codes, name, side="right")
                    ranges = stored.array(int(part), "ranges")[first:last]
                same = np.zeros(len(ranges), dtype=np.int64)
                ranges = _joined(same, same, ranges[:, 0], ranges[:, 1])
                stops = [0, *ranges["end"]]
                left.append(b"".join(content[a:b] for a, b in zip(stops, [*ranges["start"], len(content)])))
                figures.append((len(content), len(content) - len(left[-1]), len(ranges)))
            counts = zip(*figures) if figures else [()] * 3
            yield pa.RecordBatch.from_arrays(batch.columns[:at] + [pa.array(left, pa.binary())] + [pa.array(c, pa.int64()) for c in counts], names=[*others, text, "n_bytes", "n_removed", "n_spans"])

    schema = texts.select(*others).schema.add(text, "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return coded.mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as a digest, and how much went."""
    left = remove_repeats(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"), "doc_id")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without repeated passages; a character that is cut in two goes whole, as do replacement characters. ``n_chars`` follows the text."""
    left = remove_repeats(docs, "doc_id").withColumn("text", F.replace(F.make_valid_utf8(F.col("text").cast("string")), F.lit("\ufffd"), F.lit("")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
