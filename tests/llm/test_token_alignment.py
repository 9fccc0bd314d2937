"""Token alignment against both tokenizers' own encoding, over texts made up here."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, product

import pytest

from switchyard.llm import token_alignment
from switchyard.llm.tables import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_path
from switchyard.llm.tokens import byte_alphabet

ODD = [
    "two  spaces\tand \n a tab", "\n\nfirst line empty", " lead", " ", "\n", "a ▁b", "<0x41> </s> <|endoftext|> <s>",
    "x" * 20_000, "日本語 テスト", "ends;\r\n}\r\n", "\x01 \x00 a", "a  b\x85 c", "\x1c a \x1d b", "é̂ 'll 's", "", None, "one", "one",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    mixed = " \n\t\r;}▁aé日'<|>0s \x1c ."
    return [*ODD, *("".join(rng.choices(mixed, k=rng.randint(1, 40))) for _ in range(300))]


@pytest.fixture(scope="module")
def groups():
    """Groups of a text found by comparing the places where tokens of both sides end."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_path(PIECE_TOKENIZER))
    alphabet = byte_alphabet()

    def spelt(i: int) -> bytes:
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def find(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts = [bytes(map(alphabet.__getitem__, a.id_to_token(i))) for i in ids[0]], list(map(spelt, ids[1]))
        if any(b"".join(p) != (" " + text).encode() for p in parts):
            return []
        ends = [list(accumulate(map(len, p))) for p in parts]
        found, done = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            upto = [e.index(end) + 1 for e in ends]
            found.append(tuple(i[s:e] for i, s, e in zip(ids, done, upto)))
            done = upto
        return found

    return find


def test_groups_and_statistics_equal_brute_force(spark, texts, groups, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT", 20)  # so that some pairs are sent and others joined
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    aligned = token_alignment.align(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
    assert aligned.columns == ["doc_id", "text", "n_a", "n_a_", "n_b", "n_groups", "groups", "links"]
    aligned = aligned.cache()
    statistics = {r.doc_id: r for r in token_alignment.link_statistics(aligned, "doc_id").collect()}

    expected = {i: groups(t) for i, t in enumerate(texts)}
    links = {i: Counter(pair for a, b in found for pair in product(a, b)) for i, found in expected.items()}
    held = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    for row in aligned.collect():
        found, own = expected[row.doc_id], links[row.doc_id]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert row.n_a == "kept"
        assert (row.groups, row.n_groups) == (written, len(found))
        assert (row.n_a_, row.n_b) == tuple(sum(len(g[s]) for g in found) for s in (0, 1))
        assert {(x.a, x.b): x.times for x in row.links} == own
        if own:
            s = statistics[row.doc_id]
            best = sum(n for (a, b), n in own.items() if held[a, b] == most[a])
            assert (s.n_links, s.n_best, s.count_sum) == (sum(own.values()), best, sum(n * held[p] for p, n in own.items()))
        else:
            assert row.doc_id not in statistics


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
    assert aligned.count() == token_alignment.link_statistics(aligned, "doc_id").count() == 0
