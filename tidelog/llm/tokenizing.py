"""Encodes whole Arrow text columns, each distinct word once.

Texts are cut where white space follows another character. No token of the
supported tokenizers reaches over such a cut, so the parts encode as they would
inside their text, and most are repeats that a worker has met before.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .textbytes import WHITE_SPACE, Block, span_codes, text_blocks
from .worker_memory import kept

#: Distinct parts that a worker remembers before it starts anew.
REMEMBERED = 1_500_000
#: Parts that the tokenizer takes in one call, each on its own.
RUN = 2000
#: Last two bytes of the white space outside ASCII; no cut is made after them.
_WIDE_SPACES = {(0xC2, 0x85), (0xC2, 0xA0), (0x9A, 0x80), (0x81, 0x9F), *((0x80, x) for x in (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF))}
_WIDE = np.zeros(1 << 16, dtype=bool)
_WIDE[[a << 8 | b for a, b in _WIDE_SPACES]] = True


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pick(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` one after another."""
    return flat[np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)]


class Encoder:
    """Ids of texts by a file of the tokenizers library.

    Names of special tokens in a text give their ids, as in a plain call of the library;
    with ``plain_names`` they are ordinary text.
    """

    def __init__(self, path: str, plain_names: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_names
        self.forget()

    def forget(self) -> None:
        self.known: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # sorted codes, where their ids begin, how many
        self.ids, self.used = np.zeros(1 << 20, dtype=np.uint32), 0

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each code begin (-1 if it isn't known) and how many there are."""
        begin, size = np.full(len(codes), -1, dtype=np.int64), np.zeros(len(codes), dtype=np.int64)
        for known, begins, sizes in self.known:
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            hit = known[at] == codes
            begin[hit], size[hit] = begins[at[hit]], sizes[at[hit]]
        return begin, size

    def learn(self, codes: np.ndarray, texts: list[str]) -> None:
        """Encodes new parts; ``codes`` are sorted."""
        runs = [texts[i:i + RUN] for i in range(0, len(texts), RUN)]
        found, sizes = [], []
        for run, x in zip(runs, self.tokenizer.encode_batch(runs, is_pretokenized=True, add_special_tokens=False)):
            found.append(np.array(x.ids, dtype=np.uint32))
            sizes.append(np.bincount(np.array(x.word_ids, dtype=np.int64), minlength=len(run)))
        flat, size = np.concatenate(found), np.concatenate(sizes)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used:self.used + len(flat)] = flat
        new = codes, self.used + np.cumsum(size) - size, size.astype(np.int32)
        self.used += len(flat)
        while self.known and len(self.known[-1][0]) < 2 * len(new[0]):  # few lists to search, and each code moves seldom
            new = tuple(np.concatenate(x) for x in zip(self.known.pop(), new))
            order = np.argsort(new[0], kind="stable")
            new = tuple(x[order] for x in new)
        self.known.append(new)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the parts of a block's texts begin."""
        space = WHITE_SPACE[data]
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = space[1:] & ~space[:-1]
        cut[2:] &= ~_WIDE[data[:-2].astype(np.uint16) << 8 | data[1:-1]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and how many each text has."""
        data, offsets = block.data, block.offsets
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(block.rows, dtype=np.int64)
        start = self.starts(data, offsets)
        end = np.append(start[1:], len(data))
        codes, first, back = np.unique(span_codes(data, start, end, fold=False), return_index=True, return_inverse=True)
        if sum(len(x[0]) for x in self.known) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(self.find(codes)[0] < 0)
        if len(new):
            raw = data.tobytes()
            self.learn(codes[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
        begin, size = (x[back] for x in self.find(codes))
        row = np.searchsorted(offsets, start, side="right") - 1
        return pick(self.ids, begin, size), np.bincount(row, weights=size, minlength=block.rows).astype(np.int64)


def encoder(path: str) -> Encoder:
    """One encoder for each worker and file; later stages let it go."""
    return kept(Encoder, path)


def encoded(column: pa.Array, path: str, end: int | None = None) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Runs of texts: the first one's row, and each text's ids, followed by ``end`` if given."""
    for block in text_blocks(column):
        ids, counts = encoder(path).encode(block)
        ends = np.cumsum(counts)
        if end is not None:
            ids = np.insert(ids, ends, end)
            ends = ends + np.arange(1, len(ends) + 1)
        yield block.first, np.split(ids, ends[:-1])
