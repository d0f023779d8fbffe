"""Encoding by remembered parts against plain calls of the library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidelog.llm.textbytes import text_blocks
from tidelog.llm.tokenizing import Encoder, tokenizer_path

from .rows import prose

TEXTS = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>x", "word<|startoftext|>\n <|endoftext|>", "", prose(3, 40), "<|endoftext", "a  b　 c  "]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("plain_names", [False, True])
def test_ids_equal_a_plain_call(file, plain_names):
    library, encoder = Tokenizer.from_file(tokenizer_path(file)), Encoder(tokenizer_path(file), plain_names)
    library.encode_special_tokens = plain_names
    for _ in range(2):  # the second time from memory
        (block,) = text_blocks(pa.array(TEXTS))
        ids, counts = encoder.encode(block)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in TEXTS]
