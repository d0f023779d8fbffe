"""Interpolated modified Kneser-Ney n-gram models, counted in Spark.

Sequences of tokens are counted from the longest n-grams down. Each level is one
pass over the text: the counts of the level above are looked up, and every
occurrence adds its share of a distinct n-gram to the shorter n-grams that end
and begin it. So each level is one aggregation by code, whose map side adds up
frequent n-grams before they are sent. Levels between the longest n-grams and
single tokens are counted in a few passes, each for its ranges of codes, so that only
a part of a level lies in shuffle files at once. The levels are stored as sorted arrays
(:mod:`hash_tables`) that workers map to score texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .hash_tables import BLOCKS_DDL, Table, blocks, smallest, store, table
from .textbytes import chain

#: Passes over the text for each level but the longest and that of single tokens, which are few.
PASSES = 2


class Sequences(NamedTuple):
    """Token codes with their left context; ``scored`` are the positions that count, ``weight`` how often each does."""

    codes: np.ndarray
    scored: np.ndarray
    weight: np.ndarray


def _grams(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length 1 to ``order``, the code of the n-gram that ends at each position."""
    found = [codes]
    for _ in range(1, order):
        longer = found[-1].copy()
        longer[1:] = chain(found[-1][:-1], codes[1:])
        found.append(longer)
    return found


def _with_contexts(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The positions ``at`` and those right before them, each once; and where in that list either of each pair stands.

    In running text most tokens are the context of the next, so their n-grams need looking up only once.
    """
    needed = np.zeros(size, dtype=bool)
    needed[at] = needed[at - 1] = True
    place = np.cumsum(needed) - 1
    return np.flatnonzero(needed), place[at], place[at - 1]


def _shortened(text: Sequences, k: int, above: Table, gives: np.ndarray, longest: bool, share_of: tuple[np.uint64, np.uint64]) -> tuple[np.ndarray, list[np.ndarray]]:
    """What a text's ``k``-grams add to the distinct shorter n-grams with codes in ``share_of``."""
    grams = _grams(text.codes, k)
    needed, end, begin = _with_contexts(text.scored, len(text.codes))
    codes = grams[-2][needed]
    own = (codes >= share_of[0]) & (codes <= share_of[1])
    distinct, back = np.unique(codes[own], return_inverse=True)
    place = np.full(len(codes), len(distinct))  # what other passes count goes to one more place, which is cut off
    place[own] = back
    counted = np.flatnonzero(own[end] | own[begin])
    end, begin, weight = place[end[counted]], place[begin[counted]], text.weight[counted]
    found = above.find(grams[-1][text.scored[counted]], *(("count",) if longest else ("seen", "count")))
    seen, count = found[0], found[-1]
    share = weight / seen
    add = lambda at, values: np.bincount(at, weights=values, minlength=len(distinct) + 1)[:-1]
    return distinct, [add(end, weight), add(end, share), add(begin, share * count), add(begin, share * _given_up(count, gives))]


def _counts_of_counts(counts: np.ndarray) -> dict[str, float]:
    few = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)
    return {f"with {i}": few[i] for i in range(1, 6)} | {"sum": counts.sum()}


def _discounts(figures: dict[str, float]) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more give up."""
    n, usual = [figures.get(f"with {i}", 0.0) for i in range(5)], np.array([0.0, 0.5, 0.75, 0.75])
    if not all(n[1:]):  # too little text to estimate from
        return usual
    y = n[1] / (n[1] + 2 * n[2])
    found = np.array([0.0, *(i - (i + 1) * y * n[i + 1] / n[i] for i in (1, 2, 3))])
    return np.where(found > 0, found, usual)  # giving up nothing would leave unseen tokens without any probability


def _given_up(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, 3).astype(np.int64)]


def _shares(parts: int, passes: int) -> list[tuple[np.uint64, np.uint64]]:
    """The first and last code of each pass; a range of codes belongs to one pass."""
    cuts = sorted({i * parts // passes for i in range(passes + 1)})
    return [(np.uint64((a << 64) // parts), np.uint64((b << 64) // parts - 1)) for a, b in zip(cuts, cuts[1:])]


@dataclass(frozen=True)
class Model:
    """A trained model: where its tables lie, and the few figures that hold for all of them."""

    folder: str
    parts: int
    discounts: tuple[np.ndarray, ...]
    tokens: float
    types: float
    endings: float
    spare: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    def score(self, text: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """For each scored position, log10 of the token's probability and the token's count in the training text."""
        grams = _grams(text.codes, self.order)
        needed, end, begin = _with_contexts(text.scored, len(text.codes))
        find = lambda k, at, *names: table(f"{self.folder}/{k}", self.parts).find(grams[k - 1][at], *names)
        seen, count, total, backoff = find(1, needed, "seen", "count", "total", "backoff")
        seen, count = seen[end], count[end]
        p = (count - _given_up(count, self.discounts[0]) + self.spare / (self.types + 1)) / max(self.endings, 1.0)
        if not self.endings:
            p += 1.0
        for k in range(2, self.order + 1):
            before, rest = total[begin], backoff[begin]
            if k < self.order:
                count, total, backoff = find(k, needed, "count", "total", "backoff")
                count = count[end]
            else:
                count, = find(k, text.scored, "count")
            p = np.where(before > 0, (count - _given_up(count, self.discounts[k - 1])) / np.maximum(before, 1) + rest * p, p)
        return np.log10(p), seen


def train(text: DataFrame, read: Callable[[pa.RecordBatch], Iterator[Sequences]], order: int, folder: str, parts: int) -> Model:
    """Counts what ``read`` finds in the rows of ``text`` into a model of ``order`` 2 or more.

    ``read`` must put at least ``order - 1`` positions before each scored one.
    """
    def longest(batches):
        found = ((_grams(s.codes, order)[-1][s.scored], [s.weight]) for b in batches for s in read(b))
        yield from blocks(found, parts)

    def keep_longest(codes, sums):
        counts = np.rint(sums[0])
        return {"count": smallest(counts)}, _counts_of_counts(counts)

    figures = store(text.mapInArrow(longest, BLOCKS_DDL), f"{folder}/{order}", parts, keep_longest)
    discounts = [_discounts(figures)]

    for k in range(order, 1, -1):
        gives = discounts[0]

        def shorter(batches, share_of, k=k, gives=gives):
            above = table(f"{folder}/{k}", parts)

            found = (_shortened(s, k, above, gives, k == order, share_of) for b in batches for s in read(b))
            yield from blocks(found, parts)

        def keep(codes, sums):
            seen, count, total = np.rint(sums[:3])
            backoff = (sums[3] / np.maximum(total, 1)).astype(np.float32)
            figures = _counts_of_counts(count) | {"tokens": seen.sum(), "types": np.count_nonzero(seen)}
            return {"seen": smallest(seen), "count": smallest(count), "total": smallest(total), "backoff": backoff}, figures

        figures = Counter()
        for share in _shares(parts, PASSES if k > 2 else 1):
            figures.update(store(text.mapInArrow(partial(shorter, share_of=share), BLOCKS_DDL), f"{folder}/{k - 1}", parts, keep))
        discounts.insert(0, _discounts(figures))

    spare = sum(figures.get(f"with {i}", 0.0) * discounts[0][min(i, 3)] for i in range(1, 6))
    return Model(folder, parts, tuple(discounts), figures.get("tokens", 0.0), figures.get("types", 0.0), figures.get("sum", 0.0), spare)
