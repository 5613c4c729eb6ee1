"""Token counts that follow edits of a text without encoding it anew."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tokens import Encoder

#: Characters from ``start`` to ``end`` are replaced by ``new``.
Edit = tuple[int, int, str]


class CountTree:
    """A text's pre-tokens as leaves of a tree that sums characters and tokens.

    An edit re-encodes the leaves it touches and the one on either side, whose
    pre-tokens it may join or split, and renews the sums above them.
    """

    def __init__(self, text: str, encoder: Encoder):
        self.encoder = encoder
        self.leaves = encoder.segments(text)
        self.encoded = 0
        self.width = 1 << max(0, len(self.leaves) - 1).bit_length()
        empty = [0] * (self.width - len(self.leaves))
        self.chars = [0] * self.width + [len(s) for s in self.leaves] + empty
        self.tokens = [0] * self.width + encoder.counts(self.leaves) + empty
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf(self, char: int) -> tuple[int, int]:
        """The leaf with a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if char >= before + self.chars[node]:
                before += self.chars[node]
                node += 1
        return node - self.width, before

    def replace(self, start: int, end: int, new: str) -> None:
        """Apply an edit of the text as it is now."""
        if not self.chars[1]:
            self.__init__(new, self.encoder)
            return
        first, before = self._leaf(max(0, start - 1))
        last, _ = self._leaf(min(end, self.chars[1] - 1))
        old = "".join(self.leaves[first : last + 1])
        text = old[: start - before] + new + old[end - before :]
        self.leaves[first : last + 1] = [text] + [""] * (last - first)
        self.encoded += len(text)
        for leaf in range(first, last + 1):
            self.chars[leaf + self.width] = self.tokens[leaf + self.width] = 0
        self.chars[first + self.width] = len(text)
        self.tokens[first + self.width] = len(self.encoder.encode(text)) // 4
        low, high = (first + self.width) // 2, (last + self.width) // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2

    @property
    def total(self) -> int:
        """Tokens of the whole text."""
        return self.tokens[1]


def repeated_line_edits(text: str) -> list[Edit]:
    """Edits that take out every line with a word that an earlier line equals."""
    seen: set[str] = set()
    edits = []
    for line in re.finditer(r"[^\n]*\n?", text):
        words = line[0].rstrip("\n")
        if words in seen:
            edits.append((line.start(), line.end(), ""))
        elif words.strip():
            seen.add(words)
    return edits


def count_edited(
    docs: DataFrame, tokenizer: Broadcast, edits: Callable[[str], list[Edit]],
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Token counts of every text before and after its edits.

    ``edits`` gives a text's edits in order, without overlaps. Returns ``doc_id,
    n_tokens, n_edits, n_tokens_edited, n_chars_encoded``; the last column says
    how much text the edits made it encode again. Null and empty texts count 0
    tokens. Every row is counted, repeated ones too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(tokenizer)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                whole = value.as_py() or ""
                changes = edits(whole)
                if changes:
                    tree = CountTree(whole, encoder)
                    total = tree.total
                    for change in reversed(changes):
                        tree.replace(*change)
                    rows.append((total, len(changes), tree.total, tree.encoded))
                else:
                    total = len(encoder.encode(whole)) // 4
                    rows.append((total, 0, total, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, pa.int64()) for v in zip(*rows))], names)

    names = ["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded"]
    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(count, ", ".join(f"{n} bigint" for n in names))
