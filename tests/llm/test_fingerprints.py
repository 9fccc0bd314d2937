"""SimHash classes against brute force, over texts and fingerprints made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from switchyard.llm import fingerprints


def clusters(prints: list[int], links) -> list[int]:
    """Smallest place that each fingerprint is linked to."""
    least = list(range(len(prints)))

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return [root(i) for i in least]


def all_links(prints: list[int], radius: int) -> list[tuple[int, int]]:
    return [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= radius]


def slow_simhash(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, min(len(words), 1)))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_classes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "GROUP", 8)  # so that groups are split
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [rng.choice(["Éa", "b", "C\x85c", "dd", "e."]) + str(rng.randrange(50)) for _ in range(200)]
        for _ in range(8):
            words[rng.randrange(len(words))] = "New"
            texts.append(rng.choice(" \n\t").join(words))
    texts += [None, "", " \n", "one", "ONE", "one two three", *[texts[5]] * 20]
    docs = spark.createDataFrame([(900 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    signed = fingerprints.fingerprints(docs).cache()
    result = fingerprints.simhash_classes(signed)
    assert result.columns == [*docs.columns, "simhash", "component_id_"]

    rows = sorted(result.collect(), key=lambda r: r.doc_id)
    prints = [slow_simhash(r.text) for r in rows]
    assert [r.simhash % (1 << 64) for r in rows] == prints
    least = clusters(prints, all_links(prints, fingerprints.RADIUS))
    assert len(set(least)) < len(set(prints))
    assert [r.component_id_ for r in rows] == [rows[i].doc_id for i in least]


def test_missing_and_no_keys(spark):
    rows = [(None, 5), (None, 5), (None, 4), (7, 1 << 40), (7, 1 << 40), (3, -1)]
    docs = spark.createDataFrame(rows, "doc_id long, simhash long").cache()
    found = [(r.doc_id, r.component_id) for r in fingerprints.simhash_classes(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 7)] * 3 + [(7, 7)] * 2 + [(3, 3)], key=str)
    assert fingerprints.simhash_classes(docs.where("doc_id = 0")).count() == 0


@pytest.mark.parametrize("radius", [1, 3, 4, 7])
def test_bit_sliced_links_join_what_all_links_join(radius):
    rng = np.random.default_rng(radius)
    groups = []
    for n in (2, 63, 64, 65, 130):
        near = rng.integers(0, 2**63, n // 6 + 1, dtype=np.uint64)[rng.integers(0, n // 6 + 1, n)]
        for _ in range(6):
            near ^= np.where(rng.random(n) < 0.5, np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64), np.uint64(0))
        groups.append(np.unique(near))
    links = set(fingerprints.near_links(groups, radius))
    for group in (g.tolist() for g in groups):
        own = [(group.index(a), group.index(b)) for a, b in links if a in group and b in group]
        assert clusters(group, own) == clusters(group, all_links(group, radius))


@pytest.mark.parametrize("n", [1, 10**7, 10**11])
def test_fingerprints_within_the_radius_share_a_mask(n):
    rng = random.Random(n)
    masks = fingerprints.masks(n)
    for _ in range(200):
        flipped = sum(1 << bit for bit in rng.sample(range(64), fingerprints.RADIUS))
        assert any(mask & flipped == 0 for mask in masks)
