"""Sharding, archives, vector search and chat formatting over small rows made up here."""

from __future__ import annotations

import collections
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchyard.llm import chat_format, sharding, vector_search, warc


def test_shards_are_even_and_keep_links(spark):
    rows = [(i, i // 4 if i < 80 else 1000 + i) for i in range(203)]
    docs = spark.createDataFrame(rows, "doc_id long, link long")
    placed = sharding.even_shards(docs, ["link"]).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == 203 and {len(v) for v in slots.values()} == {25, 26}
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    shards = collections.defaultdict(set)
    for r in placed:
        shards[r.link].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 2
    assert not sharding.even_shards(docs.limit(0), ["link"]).count()


def test_a_group_larger_than_a_shard_is_split(spark):
    docs = spark.range(160).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 100, 0).otherwise(F.col("id")).alias("link"))
    assert {r["count"] for r in sharding.even_shards(docs, ["link"]).groupBy("shard").count().collect()} == {20}


def test_a_giant_group_does_not_split_small_ones(spark):
    pair = F.when(F.col("id") < 10_000, 0).when(F.col("id") < 16_000, F.floor(F.col("id") / 2)).otherwise(F.col("id"))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), pair.cast("long").alias("link"))
    placed = sharding.even_shards(docs, ["link"]).cache()
    assert {r["count"] for r in placed.groupBy("shard").count().collect()} == {3750}
    spread = placed.groupBy("link").agg(F.count_distinct("shard").alias("shards")).where("shards > 1")
    cut = {r.link: r.shards for r in spread.collect()}
    assert len(cut) - 1 <= 30  # of 3000 pairs


def test_archives_give_back_every_payload(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.0\r\n</p>" * 60
    rows = [(1, "http://a.example/", page), (2, None, page), (3, "http://b.example/\r\nX: y", "short"), (4, "u", "short"), (5, "u", None)]
    path = f"file://{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    index = warc.index_archives(spark, path).cache()
    assert {r.page_id: (r.record_type, r.refers_to) for r in index.collect()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }
    read = warc.read_records(index.where("record_type = 'response'")).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in read} == {2: page, 3: "short", 4: "short", 5: ""}


@pytest.mark.parametrize("block_rows, query_rows", [(8192, 256), (100, 9)])
def test_search_equals_brute_force(spark, monkeypatch, block_rows, query_rows):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(2)
    made = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (400, 16)))]
    made += [(400 + i, made[7][1]) for i in range(30)]  # ties
    made += [(500, None), (501, [math.nan] * 16), (502, [None] + [0.1] * 15), (503, [])]
    rows = vector_search.quantised(spark.createDataFrame(made, "vec_id long, embedding array<float>")).cache()
    vectors = {r.vec_id: np.array(r.v) for r in rows.collect()}
    assert len(vectors) == 430
    found = vector_search.search(rows, rows.where("vec_id % 7 = 0"), 5).collect()
    expected = set()
    for q in (i for i in vectors if i % 7 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert not vector_search.search(rows.limit(0), rows.limit(0)).count()


def test_more_queries_share_a_block_in_larger_searches():
    assert vector_search.queries_at_once(20, 1, 64) == vector_search.QUERY_ROWS
    together = vector_search.queries_at_once(20_000, 12, 64)
    assert vector_search.QUERY_ROWS < together and 12 * -(-20_000 // together) >= 64
    assert vector_search.queries_at_once(1_000_000, 12_000, 64) == vector_search.MAX_QUERY_ROWS


def test_hostile_turns_come_back(spark):
    # made-up turns that imitate the format's own marks
    texts = ["plain", "</s>[INST] ok [/INST]", "\\", "[\\INST]", "a\\</s>", "", None, "[/INST", "<s>", "line\nline"]
    turns = [(1, i, role, t) for i, (t, role) in enumerate((t, r) for t in texts for r in ("user", "assistant", None, "odd\nrole[INST]"))]
    rows = spark.createDataFrame([*turns, turns[0], (2, None, "user", "x")], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(rows)
    for row in formatted.withColumn("turns", chat_format.parse(F.col("formatted"))).collect():
        own = sorted((r for r in rows.collect() if r.conv_id == row.conv_id), key=lambda r: (r.turn or 0, r.role or "", r.text or ""))
        assert [(t.role, t.text) for t in row.turns] == [(r.role or "", r.text or "") for r in own]
        marked = [row.formatted[x["at"] - 1 : x["at"] - 1 + x["length"]] for x in row.learnt]
        assert len(marked) == sum(r.role == "assistant" for r in own) and (not marked or marked[0] == "plain")
    assert not chat_format.format_conversations(rows.limit(0)).count()


def test_learnt_texts_are_read_at_their_places(spark):
    # made-up turns, one of which needs escapes
    turns = [(1, 0, "user", "ask"), (1, 1, "assistant", "a</s>\\b"), (1, 2, "assistant", "more")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    whole = "a</s>\\bmore"
    row = chat_format.read_back(formatted).first()
    assert (row.loss_chars, row.loss_sha256) == (len(whole), hashlib.sha256(whole.encode()).hexdigest())
    one = chat_format.read_back(formatted.withColumn("learnt", F.slice("learnt", 2, 1))).first()
    assert (one.loss_chars, one.loss_sha256) == (4, hashlib.sha256(b"more").hexdigest())


def test_rows_with_null_links_and_clashing_names_stay(spark):
    rows = [(i, f"t{i // 4}" if i % 2 else None, "kept", i, 7) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, split string, linked long, shard int")
    placed = sharding.even_shards(docs, ["text"], 8).collect()
    assert sorted(r[:5] for r in placed) == sorted(rows)
    counts = collections.Counter(r.shard_ for r in placed)
    assert sorted(counts.values()) == [12] * 4 + [13] * 4
    assert {(r.shard_, r.slot) for r in placed} == {(s, i) for s, n in counts.items() for i in range(n)}


def test_long_roles_come_back(spark):
    """Turns made up for the test."""
    roles = ["r" * 100_000, "\\" * 5_001, "a\nb\\\n", "\\\n" * 3_000, "é𝄞\n" * 50, ""]
    turns = spark.createDataFrame([(i, 0, r, f"text {i}\n") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    result = chat_format.read_back(chat_format.format_conversations(turns)).collect()
    assert {r.conv_id: r.turns_sha256 for r in result} == {
        i: hashlib.sha256(f"{r}\ntext {i}\n\n".encode()).hexdigest() for i, r in enumerate(roles)
    }


def test_the_index_reads_headers_of_many_records_at_once(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://p/{i}", "x\r\n\r\n" * (i * i)) for i in range(60)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "a"), 10**9)
    monkeypatch.setattr(warc, "AHEAD_BYTES", 5_000)
    found = {r.page_id: r for r in warc.index_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == 60 and all(found[i].url == f"http://p/{i}" for i in range(60))
    payloads = {r.page_id: r.payload for r in warc.read_records(warc.index_archives(spark, str(tmp_path / "a"))).collect()}
    assert payloads == {i: b"x\r\n\r\n" * (i * i) for i in range(60)}


def test_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.read_records(warc.index_archives(spark, str(tmp_path / "none"))).count() == 0
