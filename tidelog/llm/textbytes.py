"""Words of Arrow text columns, found and hashed with array operations.

A text column is one run of UTF-8 bytes, so the words of thousands of texts are
found by a few passes over that run instead of one regular expression per text.
Words are told apart by 64-bit codes; ``A``-``Z`` count as ``a``-``z``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(codes: np.ndarray) -> np.ndarray:
    """Scatters 64-bit codes over the whole range (one to one)."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def chain(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """The code of a sequence from the code of its front and of its last item."""
    return mix(first * np.uint64(_BASE) + then)


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


WHITE_SPACE = byte_set(bytes([*range(0x09, 0x0E), 0x20]))
#: Everything in ASCII but letters; bytes of other scripts count as letters.
NOT_LETTERS = byte_set(bytes(b for b in range(0x80) if not chr(b).isalpha()))

_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]

_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = [np.full(size, x, dtype=np.uint64) for x in (_BASE, _INVERSE)]
        for s in steps:
            s[0] = 1
        _powers = (np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1]))
    return _powers


class Block(NamedTuple):
    """Neighbouring texts: rows ``first`` to ``first + len(offsets) - 1`` of a column."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole texts in runs of about ``block_bytes``; a longer text is a run of its own. Null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, ends, raw = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


class Spans(NamedTuple):
    """Stretches of a block: the text each lies in (counted in the block), its bytes and its code."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit code of the bytes of each stretch ``start`` to ``end``."""
    power, inverse = _up_to(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def words(block: Block, breaks: np.ndarray = WHITE_SPACE, fold: bool = True) -> Spans:
    """The maximal stretches without a byte of ``breaks``, in order."""
    data, offsets = block.data, block.offsets
    solid = ~breaks[data]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    start = np.flatnonzero(solid & ~before)
    end = np.flatnonzero(solid & ~after) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Spans(row, start, end, span_codes(data, start, end, fold))
