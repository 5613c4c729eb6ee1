"""Token ids of whole texts, with each distinct word encoded once per worker.

The tokenizers split a text into pre-tokens before they merge bytes, and no
pre-token goes on past the end of a word. So a text can be encoded word by word
(each with the white space before it) and the ids of a word can be kept. Texts
with white space beyond the six ASCII characters, or with the string of a special
token, are encoded whole.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forecourt.llm.words import spaced_words

SEGMENT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: A word that is one pre-token of letters and at most one of signs.
_PLAIN_WORD = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$%&#|]*)")
_OTHER_SPACE = re.compile("[\x85\xa0  -     　]")


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send the tokenizer file's text (a few MB, whatever the corpus) to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``limit`` bounds the number of words kept (some 250 MB); when it is reached
    the store starts anew, so memory stays bounded whatever the vocabulary.
    """

    _by_model: dict[int, "Encoder"] = {}

    def __init__(self, model: str, limit: int = 1_500_000):
        # Spark runs a worker per core: threads of the tokenizer's own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.undivided = "|".join([_OTHER_SPACE.pattern, *map(re.escape, self.special)])
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.model._resize_cache(0)  # each word comes once, so a second store costs time only
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        # How the vocabulary writes the bytes of accented letters, and a blank before a word.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.bytes = {b: split(chr(0xC0 | b & 0x3F))[0][0][1] for b in range(0x80, 0xC0)} | {0xC3: split("é")[0][0][0]}
        self.blank = split(" a")[0][0][:-1]
        begins = [number for token, number in self.tokenizer.get_vocab().items() if self.blank and token.startswith(self.blank)]
        self.begins = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.begins[begins] = True

    @classmethod
    def shared(cls, model: Broadcast) -> "Encoder":
        """One encoder per worker process and tokenizer."""
        key = hash(model.value)
        if key not in cls._by_model:
            cls._by_model[key] = cls(model.value)
        return cls._by_model[key]

    def learn(self, segments: list[str]) -> None:
        """Encode the segments that are not known yet.

        Ordinary words go straight to the tokenizer's model, which spares most
        of the time that a call for a text takes.
        """
        unknown = {s for s in segments if s not in self.known}
        if len(self.known) + 2 * len(unknown) > self.limit:
            self.known.clear()
            unknown = set(segments)
        words, others = [], []
        for segment in unknown:
            word = _PLAIN_WORD.fullmatch(segment)
            if word:
                words.append((segment, *word.groups()))
            else:
                others.append(segment)
        if self.blank:
            spaced = {f" {word}" for _, blank, word, _ in words if blank}
            self._learn_spaced([word for word in spaced if word not in self.known])
        for segment, blank, word, signs in words:
            self.known[segment] = self._letters(blank, word) + (self._whole(signs) if signs else b"")
        for segment, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[segment] = _packed(found.ids)

    def _learn_spaced(self, words: list[str], size: int = 1000) -> None:
        """Encode words of letters with a blank before each as one text: where the
        vocabulary writes the blank, the next word's ids begin."""
        texts = ["".join(words[i : i + size]) for i in range(0, len(words), size)]
        for i, found in enumerate(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, dtype="<u4")
            data, cuts = ids.tobytes(), [*(4 * np.flatnonzero(self.begins[ids])).tolist(), 4 * len(ids)]
            self.known.update(zip(words[i * size : (i + 1) * size], map(data.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def _letters(self, blank: str, word: str) -> bytes:
        if (ids := self.known.get(blank + word)) is None:
            plain = word.lower() if self.lowers else word
            if not plain.isascii():
                plain = plain.encode().decode("latin-1").translate(self.bytes)
            found = self.model.tokenize((self.blank if blank else "") + plain)
            ids = self.known[blank + word] = _packed([t.id for t in found])
        return ids

    def _whole(self, text: str) -> bytes:
        if text not in self.known:
            self.known[text] = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return self.known[text]

    def segments(self, text: str) -> list[str]:
        """Parts of a text whose ids do not depend on each other."""
        if not text.isascii() and _OTHER_SPACE.search(text) or any(token in text for token in self.special):
            return [text]
        return SEGMENT.findall(text)

    def _ids(self, segments: list[str]) -> list[bytes]:
        try:
            return [self.known[s] for s in segments]
        except KeyError:
            self.learn(segments)
            return [self.known[s] for s in segments]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(self._ids(self.segments(text)))

    def encode_column(self, column: pa.Array) -> Iterator[bytes]:
        """Ids of each text of a column; a null text has none. Each distinct word of the
        column is looked up once."""
        parts, first = spaced_words(column)
        coded = parts.dictionary_encode()
        whole = pc.match_substring_regex(column, self.undivided).to_pylist()
        ids = self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        codes, bounds = coded.indices.to_numpy(), first.tolist()
        for row, alone in enumerate(whole):
            if alone:
                yield self._whole(column[row].as_py())
            else:
                yield b"".join(map(ids.__getitem__, codes[bounds[row] : bounds[row + 1]].tolist()))

    def counts(self, segments: list[str]) -> list[int]:
        """Number of ids of each segment."""
        return [len(ids) // 4 for ids in self._ids(segments)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
