from __future__ import annotations

import os
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forecourt.llm.tokens import Encoder

TEXTS = [
    "one<|endoftext|>two", " <|endoftext|>", "<|startoftext|> a", "<|ENDOFTEXT|>", "<|endof text|>", "a < b", "Été déjà-vu, 3.5kg!",
    "\u00a0wide\u3000blanks", "", "  two  blanks\n\nand lines ", "don't  we'll", "世界 ✅", "x" * 500,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("limit", [3, 1000])
def test_ids_are_those_of_the_library(name, limit):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read(), limit)
    library = Tokenizer.from_file(path)
    for text in TEXTS * 2:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_column_has_the_ids_of_its_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    library = Tokenizer.from_file(path)
    texts = [None, *TEXTS, " tail \n\n", "a b", "b c, a été!"] * 2
    ids = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert list(encoder.encode_column(pa.array(texts).slice(3))) == [struct.pack(f"<{len(i)}I", *i) for i in ids[3:]]
    assert list(encoder.encode_column(pa.array([], pa.string()))) == []
