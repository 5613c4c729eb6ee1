from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from forecourt.llm.alignment import align, align_tokens, link_scores, share_tokenizers

TEXTS = [
    "The quick brown fox jumps over the lazy dog. " * 3, "Étés  à   la plage\n\n\tdéjà vu", "<|endoftext|> and <s> </s> <unk> <0x0A>",
    "世界 — ok ✅ 😀", "a▁b isn't given back", "", None, " ", "\r\n", "x" * 3000, "word " * 5000, "1234567890 3.14159", "the the the",
    "The quick brown fox jumps over the lazy dog. " * 3, "\x00 zero", "trailing blanks   ",
]


def tokens(text):
    """Ids and end offsets of both tokenizers, each taken from its own library."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    pieces = [
        bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in zip(b, map(second.id_to_piece, b))
    ]
    if not text or b"".join(pieces) != (" " + text).encode():
        return [], [], [], []
    # One character of a byte-level token stands for one byte.
    return a.ids, np.cumsum([len(t) for t in a.tokens]).tolist(), b, np.cumsum([len(p) for p in pieces]).tolist()


def test_groups_and_links_equal_brute_force(spark, workers_find_package):
    folder = os.environ["TOKENIZER_DIR"]
    files = share_tokenizers(spark, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pairs int, n_a string")
    counts, links, want = Counter(), {}, {}
    for number, text in enumerate(TEXTS):
        a, ends_a, b, ends_b = tokens(text or "")
        starts_a, starts_b = [0, *ends_a], [0, *ends_b]
        groups = []
        for low, high in zip([0, *sorted(set(ends_a) & set(ends_b))], sorted(set(ends_a) & set(ends_b))):
            groups.append("|".join(
                ",".join(str(i) for i, end in zip(ids, ends) if low < end <= high)
                for ids, ends in ((a, ends_a), (b, ends_b))
            ))
        links[number] = [] if len(a) > 4000 else [
            (a[i], b[j]) for i in range(len(a)) for j in range(max(0, int(np.searchsorted(ends_b, starts_a[i])) - 1), len(b))
            if starts_b[j] < ends_a[i] and starts_a[i] < ends_b[j]
        ]
        if len(a) > 4000:  # one token against one
            assert ends_a == ends_b
            links[number] = list(zip(a, b))
        counts.update(links[number])
        want[number] = (len(a), len(b), len(groups), len(links[number]), ";".join(groups))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {r.doc_id: r for r in link_scores(align_tokens(docs, files)).collect()}
    assert len(got) == len(TEXTS)
    for number, row in got.items():
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == want[number]
        assert row.n_best == sum(counts[p] == most[p[1]] for p in links[number])
        assert row.count_sum == sum(counts[p] for p in links[number])
    assert got[2].n_a > 20 and got[4].n_a == 0


@pytest.mark.parametrize("seed", range(30))
def test_stretches_and_irregular_groups_cover_both_lists(seed):
    pick = np.random.default_rng(seed)
    size = int(pick.integers(1, 300))
    a, b = (np.flatnonzero(pick.random(size) < share).astype(np.int32) for share in (0.9, pick.random()))
    a, b = (np.append(ends, np.int32(size)) for ends in (a, b))
    at_a = at_b = 0
    cuts = []
    for i, i2, j, j2 in align(a, b):
        assert (i, j) == (at_a, at_b)
        cuts += a[i:i2].tolist() if a[i] == b[j] else [int(a[i2 - 1])]
        at_a, at_b = i2, j2
    assert (at_a, at_b) == (len(a), len(b)) and cuts == np.intersect1d(a, b).tolist()


def test_no_documents(spark, workers_find_package):
    folder = os.environ["TOKENIZER_DIR"]
    files = share_tokenizers(spark, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert link_scores(align_tokens(docs, files)).collect() == []
