from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from forecourt.llm.decontamination import contaminated
from forecourt.llm.packing import best_two_fit, pack_sequences, token_pieces
from forecourt.llm.quality_rules import judge_quality
from forecourt.llm.repeats import drop_repeats
from forecourt.llm.simhash import near_duplicates
from forecourt.llm.simple8b import Segment, file_order, read_token_files, write_segment, write_token_files
from forecourt.llm.token_counts import count_edited, repeated_line_edits
from forecourt.llm.tokens import share_tokenizer
from forecourt.llm.toxicity import fit_chain


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_repeats_equal_brute_force(docs):
    size, first = 13, {}
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for key, text in rows:
        found = words_of(text)
        for i in range(len(found) - size + 1 if key is not None else 0):
            window = tuple(found[i : i + size])
            first[window] = min(first.get(window, key), key)
    want = Counter()
    for key, text in rows:
        found = words_of(text)
        gone = set()
        for i in range(len(found) - size + 1 if key is not None else 0):
            if first[tuple(found[i : i + size])] < key:
                gone.update(range(i, i + size))
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        want[key, len(found), len(gone), None if text is None else kept] += 1
    got = drop_repeats(docs, size, keep_layout=False).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == want
    laid_out = drop_repeats(docs, size).collect()
    assert Counter((r.doc_id, tuple(words_of(r.text))) for r in laid_out) == Counter(
        (r.doc_id, tuple(words_of(r.text))) for r in got
    )


def test_copy_leaves_other_text_of_its_id(spark, workers_find_package):
    first, other, passage = (" ".join(f"{c}{i}" for i in range(20)) for c in "abc")
    rows = [(1, first), (2, passage), (3, first), (3, f"{other} {passage}")]
    got = drop_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), 13, keep_layout=False).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, first), (2, passage), (3, ""), (3, other)]


def brute_print(text):
    found = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in words_of(text)]
    size = min(3, len(found))
    hashes = [xxh64_intdigest(" ".join(found[i : i + size]), 42) for i in range(len(found) - size + 1)] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs):
    rows = [(r.doc_id, brute_print(r.text)) for r in docs.collect()]
    group = {p: {p} for _, p in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    ids = defaultdict(list)
    for key, mark in rows:
        ids[id(group[mark])] += [key] if key is not None else []
    want = Counter((key, mark, min(ids[id(group[mark])], default=None)) for key, mark in rows)
    got = Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs, 3, 3).collect())
    assert got == want


def test_packing_places_every_piece_once(spark, docs, tokenizer_file):
    pieces = token_pieces(docs, share_tokenizer(spark, tokenizer_file), 64, 1)
    packed = pack_sequences(pieces, 64, group_rows=100).collect()
    texts = Counter()
    for r in docs.collect():
        ids = [*ids_of(tokenizer_file, r.text), 1]
        texts.update((r.doc_id, i // 64, i, tuple(ids[i : i + 64])) for i in range(0, len(ids), 64))
    assert texts == Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in packed)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_two_pieces_replace_a_shorter_one():
    sequence, _ = best_two_fit([60, 30, 20, 19], 100)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]
    with pytest.raises(ValueError):
        best_two_fit([101], 100)


def test_token_files_round_trip(spark, docs, tokenizer_file):
    path = write_token_files(docs, share_tokenizer(spark, tokenizer_file), 0)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: (r.file, r.place))
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys)
    want = Counter((r.doc_id, (*ids_of(tokenizer_file, r.text), 0)) for r in docs.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want


def test_a_task_may_write_many_files(spark, docs, tokenizer_file):
    tokenizer = share_tokenizer(spark, tokenizer_file)
    read = lambda **sizes: read_token_files(spark, write_token_files(docs, tokenizer, 0, **sizes))
    many, whole = (
        [(r.doc_id, r.ids) for r in rows.orderBy(*file_order(), "place").collect()]
        for rows in (read(segment_ids=50, file_segments=2), read())
    )
    assert many == whole
    files = read(segment_ids=50, file_segments=2).select(*file_order()).distinct().collect()
    assert len(files) > len({r[0] for r in files})


def test_files_of_a_task_are_in_order_whatever_the_job_is_called(spark):
    # Made-up names: the job's random id may hold a part like that of a file's number.
    names = [f"part-{task:05}-0a1b2c3d-1111-c{other}-8888-0123456789ab-c{file:03}.txt" for task, file, other in
             ((0, 0, 900), (0, 1, 800), (0, 2, 700), (1, 0, 600))]
    rows = spark.createDataFrame([(name,) for name in reversed(names)], "file string")
    assert [r.file for r in rows.orderBy(*file_order()).collect()] == names


def test_segment_keeps_rare_and_large_ids():
    ids = np.concatenate([np.arange(9000), np.full(500, 7), [2**32 - 1, 0]]).astype("<u4")
    segment = Segment(write_segment([3, None], [ids.tobytes(), b""]))
    assert segment.doc_ids == [3, None] and (segment.ids() == ids).all()
    assert (segment.ranks(5000, 5010) == segment.ranks(0, len(ids))[5000:5010]).all()


def test_edited_counts_equal_full_encoding(spark, tokenizer_file, workers_find_package):
    texts = ["a b\na b\nc  d\na b", "x\n\nx\n y\nx", "", None, "one line", "é\xa0è\né\xa0è\nend", "  \n  \nq\nq"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in count_edited(rows, share_tokenizer(spark, tokenizer_file), repeated_line_edits).collect():
        after = before = texts[r.doc_id] or ""
        for start, end, new in reversed(repeated_line_edits(before)):
            after = after[:start] + new + after[end:]
        assert (r.n_tokens, r.n_tokens_edited) == (len(ids_of(tokenizer_file, before)), len(ids_of(tokenizer_file, after)))


def test_repeated_words_and_lines(docs):
    for r in judge_quality(docs).collect():
        found = words_of(r.text)
        windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        covered = {j for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.n_repeat_words) == (len(found), len(covered))
        assert r.base_failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
        assert not (r.kept and r.base_failed)


def test_reworded_questions_are_found(spark):
    # Made-up benchmark item and documents.
    item = "yesterday Anna bought 12 apples at 3 euros each and gave 12 apples to a friend of hers"
    other = item.replace("Anna", "Bert").replace("12", "40").replace("3 euros", "7 dollars")
    mixed = other.replace("40 apples to", "41 apples to")
    rows = [(1, f"Some words before. {item}! And after"), (2, other), (3, mixed), (4, "clean text of no note at all"), (5, None), (6, ""), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(9, item), (9, item), (8, "too short"), (7, None)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(1, 9), (2, 9)}


def found_items(spark, docs, items):
    texts = [spark.createDataFrame(list(enumerate(t)), f"{key} bigint, text string") for key, t in (("doc_id", docs), ("item_id", items))]
    return {(r.doc_id, r.item_id) for r in contaminated(*texts).collect()}


def test_short_questions_are_found(spark):
    # Made-up benchmark items and documents.
    items = ["What is the capital of France?", "Compute 3 4 5 6 7 8", "Janet has many red apples today"]
    docs = [f"some words before. {item} And more after" for item in items]
    docs += ["Emma has many red apples today", "as we know. Paris is the capital of France", "then compute 4 5 6 7 8 9 now"]
    assert found_items(spark, docs, items) == {(0, 0), (1, 1), (2, 2), (3, 2)}


def test_items_below_the_window_size_are_found(spark):
    # Made-up benchmark items and documents.
    items = ["Name the largest ocean", "Why?", "", "Define entropy briefly"]
    docs = ["please name the largest ocean, then go on", "Name the very largest ocean", "why", "but why not", "", None, "Define entropy briefly. Name the largest ocean!"]
    assert found_items(spark, docs, items) == {(0, 0), (2, 1), (6, 0), (6, 3)}


def test_attached_units_and_endings_may_change(spark):
    # Made-up benchmark items and documents.
    item = "every week the shop sells {} of its old bread at a lower price and {} sister then takes {} of it home for the hens"
    docs = [f"some words before {item.format(*v)} and after" for v in (("30%", "Emma’s", "7kg"), ("30 %", "Emma's", "7 miles"))]
    assert found_items(spark, docs, [item.format("20%", "Janet's", "5kg")]) == {(0, 0), (1, 0)}
    degrees = "the water in this old pot is at {} before we put it on the fire"
    assert found_items(spark, [degrees.format("30 °C"), degrees.format("70°F")], [degrees.format("20°C")]) == {(0, 0), (1, 0)}


def test_different_values_may_become_equal(spark):
    # Made-up benchmark item and documents.
    item = "there are {} red apples and {} green apples in the old basket"
    assert found_items(spark, [item.format(4, 4), item.format(7, 8)], [item.format(5, 3)]) == {(0, 0), (1, 0)}
    assert found_items(spark, [item.format(4, 4), item.format(7, 8)], [item.format(5, 5)]) == {(0, 0)}


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts; "foulword" and "nastyword" stand for abuse.
    rows = [(i, f"plain words {i % 7} here {'foulword' if i % 4 == 0 else 'nice'} {'nastyword' if i % 8 == 0 else ''}", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0), y) for i, _, y in rows if i < 200], "doc_id bigint, rude int, toxic int")
    scored = fit_chain(docs, labels, ["rude", "toxic"]).score(docs)
    assert {r.doc_id for r in scored.where("is_toxic").collect()} == {i for i, _, y in rows if y}


def test_rare_or_missing_toxic_labels(spark):
    # Made-up texts; "foulword" stands for abuse.
    docs = spark.createDataFrame([(i, "foulword here" if i % 50 == 0 else f"nice words {i % 7}") for i in range(600)], "doc_id bigint, text string")
    labels = docs.select("doc_id", F.contains("text", F.lit("foulword")).cast("int").alias("toxic"))

    def toxic(labels, **most):
        return {r.doc_id for r in fit_chain(docs, labels, ["toxic"], **most).score(docs).where("is_toxic").collect()}

    assert toxic(labels.where("toxic = 0")) == toxic(labels.where("toxic = 1")) == toxic(labels.limit(0)) == set()
    assert toxic(labels, most_rows=100) == set(range(0, 600, 50))
