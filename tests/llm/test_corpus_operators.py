"""Corpus operators on small made-up tables, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import benchmark_overlap, near_duplicates, packing, repeated_passages, repetition, token_files
from tallyspark.llm.fm_index import FMIndex
from tallyspark.llm.token_ids import Encoder, encoder, tokenizer_file
from tallyspark.llm.words import text_slices

DOCS = "lang string, doc_id long, text string, a string, component string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, empty, null and very long ones."""
    pick = random.Random(7)
    words = ["".join(pick.choice("abcdeé ß") for _ in range(pick.randint(1, 9))).replace(" ", "x") for _ in range(900)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    base, passage = text(120), text(30)
    found = [None, "", " \n\t", "One", "one", "two words", base, base, base.upper(), text(20_000)]
    for _ in range(40):
        changed = base.split()
        changed[pick.randrange(120)] = pick.choice(words)
        found += [" ".join(changed), text(80) + "\n" + passage + "\n" + text(pick.randint(0, 60)), text(pick.randint(1, 12))]
    found.append("the the the the " * 60)
    return [(i * 3 + 1, t) for i, t in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns named like ones that the operators use themselves.
    return spark.createDataFrame([("en", i, t, "x", "y") for i, t in rows], DOCS).repartition(5)


def test_near_duplicate_groups(rows, docs):
    sets, group = {}, {i: i for i, _ in rows}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    for _ in range(4):
        for i in sets:
            for j in sets:
                if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, 85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }


def test_near_duplicates_keep_few_python_workers_and_small_batches(docs, monkeypatch):
    found = sorted(near_duplicates.near_duplicate_groups(docs, 85).collect())

    def refused(*args, **kwargs):
        raise AssertionError("tables made from Python lists start workers of their own")

    monkeypatch.setattr(type(docs.sparkSession), "createDataFrame", refused)
    monkeypatch.setattr(near_duplicates, "SPREAD", 7)
    assert sorted(near_duplicates.near_duplicate_groups(docs, 85).collect()) == found


def test_original_is_found_among_copies_that_only_resemble_it(spark):
    pick = random.Random(3)
    base = [f"w{k}" for k in range(150)]
    texts = [base]
    for _ in range(300):
        copy = list(base)
        for k in pick.sample(range(5, 145, 14), 2):
            copy[k] = f"n{pick.random()}"
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs, 85).filter("component_id = 0").count() == len(texts)


def test_original_in_the_middle_is_found_by_copies_that_resemble_nothing_else(spark):
    pick = random.Random(5)
    base = [f"w{k}" for k in range(150)]

    def copy(changes):
        words = list(base)
        for k in pick.sample(range(5, 145, 7), changes):
            words[k] = f"n{pick.random()}"
        return words

    # One change leaves copies alike; with two they are only like the original.
    texts = [copy(1) for _ in range(400)] + [copy(2) for _ in range(200)]
    texts.insert(200, base)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs, 85).filter("component_id = 0").count() == len(texts)


def test_every_pair_of_a_list_is_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    pick = random.Random(9)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for _ in range(60):
        words = list(base)
        for k in pick.sample(range(5, 145, 7), pick.choice([1, 2, 2, 3, 3])):
            words[k] = f"n{k}{pick.randrange(2)}"
        texts.append(words)
    sets = [{tuple(t[k : k + 5]) for k in range(146)} for t in texts]
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 90 * len(x | y):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 90).collect()}
    assert [got[i] for i in range(len(sets))] == group


def test_repeated_passages(rows, docs):
    first, expected = {}, {}
    for i, t in sorted(rows):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
        expected[i] = (len(data), int(gone.sum()), spans, kept)
    got = repeated_passages.earlier_passages(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected
    cut = {r.doc_id: r.text for r in repeated_passages.remove_earlier_passages(docs).collect()}
    assert all(cut[i] == (t if not expected[i][1] else expected[i][3].decode("utf-8", "ignore")) for i, t in rows)


def test_long_texts_are_searched_in_pieces():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("ab "), 7)) for _ in range(9)]
    texts = pa.array(["".join(rng.choice(words, n)) for n in (900, 3, 0, 40, 700)])
    whole, cut = repeated_passages.Contexts(texts, 4), repeated_passages.Contexts(texts, 4, piece=97)

    def strings(found):
        data = found.texts.data.tobytes()
        places = {}
        for a, b, anchor, doc in zip(found.first, found.last, found.anchor, found.doc, strict=True):
            for start in range(a, b + 1):
                assert start not in places and found.texts.bounds[doc] <= start <= found.texts.bounds[doc + 1] - 50
                places[start] = (data[start : start + 50], anchor - start)
        return places

    pieces = strings(cut)
    assert pieces.keys() == strings(whole).keys()
    for found in (strings(whole), pieces):
        # Equal strings have their anchor at the same place.
        assert len(set(found.values())) == len({text for text, _ in found.values()})


def peak_bytes(work):
    """The most memory that ``work`` takes at once, and what it leaves taken."""
    tracemalloc.start()
    try:
        kept = work()
        left, most = tracemalloc.get_traced_memory()
        del kept
        return most, left
    finally:
        tracemalloc.stop()


def test_memory_of_the_anchor_search():
    # A made-up text of 1.5 MB.
    text = pa.array([np.random.default_rng(3).integers(97, 123, 3 << 19, np.uint8).tobytes().decode()])
    most, _ = peak_bytes(lambda: repeated_passages.Contexts(text, 4))
    assert most < 50e6


def test_memory_of_known_pieces():
    # Made-up words, nearly all different.
    letters = np.random.default_rng(4).integers(97, 123, 1 << 20, np.uint8)
    letters[::8] = 32
    own = Encoder(tokenizer_file())
    (part,) = text_slices(pa.array([letters.tobytes().decode()]))
    _, left = peak_bytes(lambda: own.encode(part) and None)
    assert len(own.slots) > 100_000 and left < 10e6


def test_rows_that_share_an_id(spark):
    # Made-up texts: one id on three rows, two of them equal, and items for several blocks.
    item = [" ".join(f"{c}{k}" for k in range(12)) for c in "xyz"]
    rows = [(1, f"start {item[0]} end"), (1, f"start {item[0]} end"), (1, f"other {item[1]} {item[2]}"), (2, "clean"), (None, item[0]), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(c, t) for c, t in zip("xyz", item, strict=True)], "item_id string, text string")
    one, several = (
        sorted(map(repr, benchmark_overlap.find_benchmark_passages(docs, bench, block_bytes=n).collect())) for n in (1 << 20, 30)
    )
    assert one == several and len(one) == len(rows)
    cleaned = benchmark_overlap.remove_benchmark_passages(docs, bench).collect()
    assert sorted(map(repr, [tuple(r) for r in cleaned])) == sorted(
        map(repr, [(1, "start  end"), (1, "start  end"), (1, "other "), (2, "clean"), (None, ""), (2, None)])
    )
    passage = " ".join(f"x{k}" for k in range(30))
    later = spark.createDataFrame(
        [(0, passage), *[(1, f"start {passage}!")] * 2, (1, "other"), (None, passage), (2, None)], "doc_id long, text string"
    )
    cleaned = repeated_passages.remove_earlier_passages(later).collect()
    assert sorted(map(repr, [tuple(r) for r in cleaned])) == sorted(
        map(repr, [(0, passage), (1, "start !"), (1, "start !"), (1, "other"), (None, ""), (2, None)])
    )


def test_fm_index_finds_all_occurrences():
    text = np.random.default_rng(1).integers(1, 4, 500)
    phrases = np.array([[1, 2, -1], [3, 3, 3], [2, 1, 2], [9, 1, -1]])
    index = FMIndex(text)
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases, low, high, strict=True):
        p = phrase[phrase >= 0]
        places = [k for k in range(len(text)) if (text[k : k + len(p)].tolist() == p.tolist())]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == places


def test_benchmark_passages(spark, rows, docs):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    long = words(rows[9][1])
    items = [("b", " ".join(long[50:75])), ("a", " ".join(long[60:64])), ("c", None), ("d", ""), (None, "One"), ("b2", rows[6][1])]
    windows = {}
    for name, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9)) if w else []:
            windows.setdefault(tuple(w[k : k + 10]), set()).add(name or "")
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = benchmark_overlap.find_benchmark_passages(docs, bench)
    got = {r.doc_id: r for r in benchmark_overlap.overlap_report(found).collect()}
    for i, t in rows:
        w, hit, names = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    names |= windows[tuple(w[k : k + size])]
                    hit |= set(range(k, k + size))
        r = got[i]
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(w), len(hit), len(names), digest, bool(hit))
    left = {r.doc_id: r.text for r in benchmark_overlap.remove_benchmark_passages(docs, bench).collect()}
    assert left[rows[6][0]] == "" and left[rows[0][0]] is None and left[rows[5][0]] == "two words"


def test_repetition_measures(rows, docs):
    got = {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}
    for i, t in rows:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        seen, repeated = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2)), set()
        for k in range(len(w) - 2):
            if seen[tuple(w[k : k + 3])] > 1:
                repeated |= {k, k + 1, k + 2}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.base_failed and r.kept)


def test_pieces_match_the_tokenizer():
    pick = random.Random(1)
    parts = ["a", "é", " ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "12", "²", ".", "!", "\x1c", "\x85", " don't", "I'M", "中", "“", "<|endoftext|>"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 20))) for _ in range(3000)]
    own, fresh = encoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    for part in text_slices(pa.array(texts), 1 << 14):
        ids, bounds = own.encode(part)
        for i in range(len(part)):
            whole = fresh.encode(texts[part.first + i], add_special_tokens=False).ids
            assert whole == ids[bounds[i] : bounds[i + 1]].tolist()


def test_an_added_token_has_its_one_id():
    (part,) = text_slices(pa.array(["one<|endoftext|>two", "<|endoftext", "|>"]))
    ids, bounds = encoder(tokenizer_file()).encode(part)
    fresh = Tokenizer.from_file(tokenizer_file())
    assert fresh.token_to_id("<|endoftext|>") in ids[: bounds[1]]
    assert fresh.token_to_id("<|endoftext|>") not in ids[bounds[1] :]


def test_token_codes_round_trip():
    for ids in ([], [0], [255, 256, 65_535, 65_536, 4_294_967_295] * 400, list(range(3000))):
        codes = token_files.TokenCodes(token_files.encode_ids(np.array(ids, np.uint32)))
        assert codes.all().tolist() == ids
        assert [codes[k] for k in range(len(ids))] == ids


def test_token_files(spark, rows, docs, scratch_dir):
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", tokenizer_file(), end_id=2)
    got = {r.doc_id: r for r in token_files.token_index(token_files.read_token_files(spark, f"{scratch_dir}/tokens")).collect()}
    start, own = 0, Tokenizer.from_file(tokenizer_file())
    for i, t in rows:
        ids = np.array([*own.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_fills_sequences_without_gaps(rows, docs):
    placed = packing.pack_documents(docs, tokenizer_file(), capacity=256).collect()
    sequences, pieces = {}, {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    own, total = Tokenizer.from_file(tokenizer_file()), 0
    for i, t in rows:
        n, at = len(own.encode(t or "", add_special_tokens=False).ids) + 1, 0
        for k, (piece, start, length) in enumerate(sorted(pieces[i])):
            assert (piece, start) == (k, at) and (k == 0 or length == 256)
            at += length
        assert at == n and (n > 256 or len(pieces[i]) == 1)
        total += n
    # No packing can use fewer: no two pieces over half a sequence fit together.
    large = sum(length > 128 for found in pieces.values() for _, _, length in found)
    assert len(sequences) <= max(-(-total // 256), large) + 1


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id string, text string")
    token_files.write_token_files(none, f"{scratch_dir}/none", tokenizer_file(), 2)
    for found in (
        near_duplicates.near_duplicate_groups(none), repeated_passages.earlier_passages(none), repetition.repetition_rules(none),
        packing.pack_documents(none, tokenizer_file()), benchmark_overlap.find_benchmark_passages(none, bench),
        token_files.token_index(token_files.read_token_files(spark, f"{scratch_dir}/none")),
    ):
        assert found.count() == 0
    assert benchmark_overlap.find_benchmark_passages(docs, bench).filter(F.size("spans") > 0).count() == 0
