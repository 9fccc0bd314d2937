"""Operators on texts against brute force, over small rows made up here.

The rows include null, empty, repeated, tied and very long texts, and columns
whose names clash with those that an operator adds."""

from __future__ import annotations

import collections
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchyard.llm import line_dedup, long_text, near_duplicates, packing, quality_rules, token_files
from switchyard.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path

WORDS = [f"{a}{b}{c}" for a in ("ka", "Lo", "é") for b in ("n", "ri", "mm") for c in ("a", "o.", "us")]


def made_up(n: int, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(30, 80))) for _ in range(n)]
    shared = "This line Repeats everywhere"
    texts[:12] = [f"{t}\n {shared.upper() if i % 2 else shared}\t" for i, t in enumerate(texts[:12])]
    words = texts[20].split()
    words[3] = "changed"
    return [*texts, texts[15], texts[15], " ".join(words), None, "", " \n\n ", "one", "x" * 70_000, "<|endoftext|>\\ 's\x01 Σς"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, 7, "kept") for i, t in enumerate(made_up(40))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines int, line_doc string").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def exact():
    from tokenizers import Tokenizer

    return lambda name: Tokenizer.from_file(tokenizer_path(name))


def test_shared_lines_go_and_other_columns_stay(docs, texts):
    holders = collections.Counter(k for t in texts.values() for k in set(line_dedup.line_keys(t)) if k)
    result = line_dedup.drop_repeated_lines(docs)
    assert sorted(result.columns) == sorted([*docs.columns, "n_dropped"])
    for row in result.collect():
        lines = texts[row.doc_id].split("\n")
        kept = [x for x, k in zip(lines, line_dedup.line_keys(texts[row.doc_id])) if holders[k] < 10]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert row.line_doc == "kept"


def test_first_document_keeps_its_line(docs, texts):
    kept = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(docs, keep_first=True).collect()}
    assert [kept[i] for i in range(13)] == [0] + [1] * 11 + [0]


def test_full_filters_change_nothing(docs):
    small = line_dedup.drop_repeated_lines(docs, filter_bits=64).select("doc_id", "text")
    assert not small.exceptAll(line_dedup.drop_repeated_lines(docs).select("doc_id", "text")).count()


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = text.lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    expected = {}
    for i in sorted(sets):
        same = [j for j in sorted(expected) if sets[i] == sets[j] or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        expected[i] = expected[same[0]] if same else i
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == expected
    assert near_duplicates.keep_one_of_each(docs).count() == len(set(expected.values()))


@pytest.mark.parametrize("weighted", [False, True])
def test_partners_within_a_template_family_are_found(spark, weighted):
    # all texts share a template and are just too different; each has one partner that is similar enough
    template = [f"t{k}" for k in range(604)]
    tail = lambda i: [f"p{i // 2}x{k}" for k in range(14)] + [f"d{i}x{k}" for k in range(68)]
    sets = [set(zip(*[(template + tail(i))[k:] for k in range(5)])) for i in range(3)]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(sets[0], sets[2]) < 0.79 and alike(sets[0], sets[1]) > 0.81
    rows = [(i, " ".join(template + tail(i))) for i in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.duplicate_classes(made, weighted=weighted).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(400)}


def test_signatures_estimate_weighted_similarity():
    shingles = np.arange(60, dtype=np.uint64)
    left, right = np.where(shingles < 30, 3.0, 1.0), np.where(shingles < 30, 1.0, 2.5)
    a, b = near_duplicates.sign_sets([(shingles, left), (shingles, right)], 4000)
    assert abs((a == b).mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.04


def test_packing_holds_every_piece_once(docs, texts, exact):
    capacity, seen = 64, collections.defaultdict(list)
    ids = {i: [*exact(WORD_TOKENIZER).encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for r in packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER), capacity).collect():
        piece = np.array(ids[r.doc_id][r.start : r.start + capacity], "<u4")
        assert (r.piece * capacity, r.length, r.ids_crc32) == (r.start, len(piece), zlib.crc32(piece.tobytes()))
        seen[r.sequence_id].append((r.offset, r.length))
    for places in seen.values():
        offsets, lengths = zip(*sorted(places))
        assert list(offsets) == [sum(lengths[:k]) for k in range(len(lengths))] and sum(lengths) <= capacity
    assert sum(n for places in seen.values() for _, n in places) == sum(map(len, ids.values()))


def test_packing_keeps_columns_of_the_same_name(spark):
    pieces = spark.createDataFrame([(1, 0, 5, "a", "b"), (1, 0, 5, "a", "b"), (2, 0, 4090, None, "c")], "doc_id long, piece int, length long, offset string, pack_cell string")
    packed = packing.pack(pieces).collect()
    assert sorted((r.doc_id, r.offset, r.pack_cell) for r in packed if r.offset) == [(1, "a", "b")] * 2
    assert len({(r.sequence_id, r.offset_) for r in packed}) == 3


def test_packing_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 3000, 5000)
    assert packing.assign(lengths).max() + 1 <= 1.01 * np.ceil(lengths.sum() / packing.CAPACITY)


def test_token_files_round_trip(spark, docs, texts, exact, tmp_path):
    path, start = f"file://{tmp_path}/ids", 0
    token_files.write_ids(token_files.token_ids(docs, tokenizer_path(WORD_TOKENIZER)), path)
    found = {r.doc_id: r for r in token_files.read_ids(spark, path).collect()}
    for i in sorted(texts):
        ids = [*exact(WORD_TOKENIZER).encode(texts[i], add_special_tokens=False).ids, 1]
        assert found[i].start == start and np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)


def test_code_lengths_respect_the_limit():
    lengths = token_files.code_lengths(np.array([2**k for k in range(20)]), 6)
    assert lengths.max() == 6 and sum(2.0**-lengths) <= 1
    assert token_files.code_lengths(np.array([1, 1, 2, 4]), 20).tolist() == [3, 3, 2, 1]


def test_cut_texts_encode_as_whole_ones(docs, texts, exact):
    for row in long_text.encode_texts(docs, tokenizer_path(BYTE_TOKENIZER), span=50).collect():
        ids = exact(BYTE_TOKENIZER).encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids


def test_cutoffs_keep_the_permitted_risk(spark):
    # 3000 good documents without symbols, and as many bad ones made of them
    rows = [(i, " ".join(f"w{i}x{k}" + ("##" if i % 2 else "") for k in range(25)), "en") for i in range(6000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = made.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    kept = {r.doc_id for r in quality_rules.good_documents(made, labels).collect()}
    assert kept == set(range(0, 6000, 2))
    few = quality_rules.good_documents(made, labels.limit(20))  # too few labels prove nothing
    assert few.count() == 6000


def test_rare_languages_get_cutoffs(spark):
    # good documents without symbols and bad ones made of them; "b" has too few labels of its own, and "c" none
    langs = ["a"] * 600 + ["b"] * 60 + ["c"] * 20
    rows = [(i, " ".join(f"w{i}x{k}" + ("##" if i % 2 else "") for k in range(25)), lang) for i, lang in enumerate(langs)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = made.where("lang <> 'c'").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    assert {r.doc_id for r in quality_rules.good_documents(made, labels).collect()} == set(range(0, 680, 2))


def test_a_rule_that_fails_leaves_the_others():
    whole = {rule: len(ladder) for rule, (_, _, ladder) in quality_rules.RULES.items()}
    long_words = [{**whole, "word_length": 0, "n": 1000}]
    cutoffs = quality_rules.climb(long_words, long_words, 0.02, 0.01)
    assert cutoffs == {rule: ladder[-1] for rule, (_, _, ladder) in quality_rules.RULES.items() if rule != "word_length"}
    few = [{**whole, "symbols_per_word": 0, "n": 10}]  # own labels speak against a cutoff that all together allow
    assert "symbols_per_word" not in quality_rules.climb([{**whole, "n": 2000}, *few], few, 0.02, 0.01)


def test_binomial_tail_is_exact():
    from math import comb

    for n, k in ((10, 0), (300, 2), (3000, 9)):
        value = quality_rules.binomial_tail(n, k, 0.004)
        assert value == pytest.approx(sum(comb(n, j) * 0.004**j * 0.996 ** (n - j) for j in range(k + 1)), rel=1e-7)


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert not line_dedup.drop_repeated_lines(none).count()
    assert not near_duplicates.duplicate_classes(none).count()
    assert not packing.pack_documents(none, tokenizer_path(WORD_TOKENIZER)).count()
    assert not long_text.encode_texts(none, tokenizer_path(BYTE_TOKENIZER)).count()
    assert not quality_rules.good_documents(none, labels).count()
    token_files.write_ids(token_files.token_ids(none, tokenizer_path(WORD_TOKENIZER)), f"file://{tmp_path}/none")
    assert not token_files.read_ids(spark, f"file://{tmp_path}/none").count()


def test_filter_holds_repeated_lines_and_few_others(spark):
    """In each of 20 documents 1,500 lines of its own and 50 that the next one has too."""
    texts = ["\n".join([f"own {d} {i}" for i in range(1500)] + [f"both {(d + k) % 20} {i}" for i in range(25) for k in (0, 1)]) for d in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    words = line_dedup.seen_twice(docs, line_dedup.suited_bits(20 * 1550))
    held = lambda lines: line_dedup.holds(words, b"".join(line_dedup.digests([x.encode() for x in lines])))
    assert held(f"both {d} {i}" for d in range(20) for i in range(25)).all()
    assert held(f"own {d} {i}" for d in range(20) for i in range(1500)).mean() < 0.1


def test_filter_pieces_make_up_the_whole(spark, monkeypatch):
    docs = spark.createDataFrame([(d, f"line {d % 40}\n\nown {d}") for d in range(80)], "doc_id long, text string").repartition(5)
    whole = line_dedup.seen_twice(docs, 64 * 64)
    monkeypatch.setattr(line_dedup, "PIECE_WORDS", 5)
    assert (line_dedup.seen_twice(docs, 64 * 64) == whole).all() and whole.any()


@pytest.mark.parametrize("popular", [1, 12])
def test_popular_lines_are_dropped_like_others(docs, monkeypatch, popular):
    expected = line_dedup.drop_repeated_lines(docs, keep_first=True).select("doc_id", "text")
    expected = sorted(map(tuple, expected.collect()), key=str)
    monkeypatch.setattr(line_dedup, "POPULAR", popular)
    found = line_dedup.drop_repeated_lines(docs, keep_first=True).select("doc_id", "text")
    assert sorted(map(tuple, found.collect()), key=str) == expected
