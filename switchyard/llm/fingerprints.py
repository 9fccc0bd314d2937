"""Near duplicates by SimHash, with distances counted on vertical bit planes.

Fingerprints that differ in few bits agree on at least one of a few runs of
bits, so only those that share such a run are compared.  A group that shares
one is stored as 64 planes: plane i holds bit i of all its members, packed into
machine words.  One fingerprint is then compared with 64 others at a time: the
planes of differing bits go through carry-save adders into counters that are
vertical too, and a row of comparisons is abandoned as soon as every counter
in it is past the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.components import components
from switchyard.llm.tables import read, saved, unused

BITS = 64
WORDS = 4  # words in a shingle
RADIUS = 4  # bits in which linked fingerprints may differ
SEED = 42
GROUP = 4096  # fingerprints compared in one go; a larger group is split, and its parts are paired
SHARED = 512  # fingerprints that share a run of bits, on average, at most
PLANES = 256  # words in a plane over all groups compared together: 128 kB
COMPARED = 1 << 16  # words of comparisons in one go
HASHED = 200_000  # shingles hashed before their bits are counted

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_PLACES = np.uint64(1) << np.arange(BITS, dtype=np.uint64)


def simhash(text: str | None, words: int = WORDS) -> int:
    """Fingerprint of a text: each bit is 1 if it is set in over half the hashes of the shingles."""
    from xxhash import xxh64_intdigest

    split = (text or "").encode().translate(_LOWER).split()
    if not split:
        return 0
    line = b" ".join(split)
    size = np.fromiter(map(len, split), np.int64, len(split)) + 1
    end = np.cumsum(size) - 1
    start = (end - size + 1)[: max(len(split) - words + 1, 1)]
    end = end[min(words, len(split)) - 1 :]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(start), HASHED):
        spans = zip(start[i : i + HASHED].tolist(), end[i : i + HASHED].tolist())
        hashes = np.fromiter((xxh64_intdigest(line[s:e], SEED) for s, e in spans), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(_PLACES[2 * ones > len(start)].sum())


def fingerprints(docs: DataFrame, text: str = "text", name: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of each text, as a long.  A text without words has 0."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py()) for t in batch[text]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, name])

    return docs.mapInArrow(add, docs.withColumn(name, F.lit(0).cast("long")).schema)


def masks(n: int, radius: int = RADIUS) -> list[int]:
    """Sets of bits, as masks, of which any two fingerprints within the radius share one.

    The bits are cut into runs, and each mask takes all but ``radius`` of them.
    More runs give longer masks, and so smaller groups, but more masks; there are
    as few as ``n`` fingerprints allow."""
    for runs in range(radius + 1, BITS):
        if n <= SHARED << (BITS // runs * (runs - radius)):
            break
    edges = [BITS * i // runs for i in range(runs + 1)]
    run = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(run, runs - radius)]


def planes(prints: np.ndarray) -> np.ndarray:
    """64 planes with one bit for each fingerprint, packed into 64-bit words."""
    room = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    room[: len(prints)] = prints
    bits = np.unpackbits(room.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within(rows: np.ndarray, group: np.ndarray, vertical: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint of ``rows``, a bit for each member of its group: 1 if at most ``radius`` bits differ.

    ``vertical`` has the planes of each group, and ``group`` says which one a row is compared with."""
    result = np.zeros((len(rows), vertical.shape[2]), np.uint64)
    alive, digits = np.arange(len(rows)), max(radius.bit_length(), 2)
    counter = np.zeros((digits, len(rows), vertical.shape[2]), np.uint64)  # binary digits of each count
    past = np.zeros_like(result)  # 1 once a count has gone past all digits
    for bit in range(0, BITS, 2):
        flip = np.uint64(0) - (rows[:, None] >> np.array([bit, bit + 1], np.uint64) & np.uint64(1))
        one, two = (vertical[group, bit + i] ^ flip[:, i, None] for i in (0, 1))
        half = counter[0] ^ one
        carry = counter[0] & one | half & two
        counter[0] = half ^ two
        for digit in counter[1:]:
            carry, digit[:] = digit & carry, digit ^ carry
        past |= carry
        if bit % 8 == 6:
            over = past | _exceeds(counter, radius)
            left = (over != ~np.uint64(0)).any(1)
            if bit == BITS - 2:
                result[alive] = ~over
            elif not left.all():
                alive, rows, group, past, counter = alive[left], rows[left], group[left], past[left], counter[:, left]
                if not len(alive):
                    break
    return result


def _exceeds(counter: np.ndarray, radius: int) -> np.ndarray:
    """A bit for each count: 1 if it is over the radius."""
    over, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for i in range(len(counter) - 1, -1, -1):
        if radius >> i & 1:
            equal &= counter[i]
        else:
            over |= equal & counter[i]
            equal &= ~counter[i]
    return over


def tree_links(near: np.ndarray, members: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join members as all links would: in each cluster, from one member to every other.

    ``near`` has a row for each member of a group, with a bit for each that it is near to."""
    seen = np.zeros(near.shape[1] * 64, bool)
    for first in members.tolist():
        if seen[first]:
            continue
        seen[first], frontier = True, np.array([first])
        while len(frontier):
            reached = np.unpackbits(np.bitwise_or.reduce(near[frontier], axis=0).view(np.uint8), bitorder="little")
            frontier = np.flatnonzero(reached.astype(bool) & ~seen)
            seen[frontier] = True
            yield from ((first, i) for i in frontier.tolist())


def near_links(groups: list[np.ndarray], radius: int = RADIUS) -> Iterator[tuple[int, int]]:
    """Links within each group of distinct fingerprints, enough to join all that links would join."""
    sizes = np.array([len(g) for g in groups])
    widest = -(-int(sizes.max()) // 64)
    vertical = np.zeros((len(groups), BITS, widest), np.uint64)
    for own, g in zip(vertical, groups):
        own[:, : -(-len(g) // 64)] = planes(g)
    held = np.packbits(np.arange(64 * widest) < sizes[:, None], axis=1, bitorder="little").view(np.uint64)
    rows, group = np.concatenate(groups), np.repeat(np.arange(len(groups)), sizes)
    step = max(1, COMPARED // widest)
    parts = range(0, len(rows), step)
    near = np.concatenate([within(rows[i : i + step], group[i : i + step], vertical, radius) for i in parts]) & held[group]
    linked = np.flatnonzero(np.bitwise_count(near).sum(1) > 1)
    begins = np.cumsum(sizes) - sizes
    for i in np.unique(group[linked]).tolist():
        begin, end = begins[i], begins[i] + sizes[i]
        members = linked[(linked >= begin) & (linked < end)] - begin if len(groups) > 1 else linked
        yield from ((int(groups[i][a]), int(groups[i][b])) for a, b in tree_links(near[begin:end], members))


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links a and b between the distinct longs ``simhash`` of ``prints`` that differ in at most ``radius`` bits.

    They are not all links, but join the same fingerprints as all would.  A group
    of over ``GROUP`` fingerprints is split, and every two of its parts are compared
    by a task of their own."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks(prints.count(), radius)]
    shared = F.posexplode(F.array(*(F.col("simhash").bitwiseAND(F.lit(m)) for m in signed)))
    keys = prints.select("simhash", shared.alias("mask", "shared"))
    large = keys.groupBy("mask", "shared").count().where(F.col("count") > GROUP)
    parts = F.coalesce(F.ceil(F.col("count") / GROUP), F.lit(1))
    split = keys.join(large, ["mask", "shared"], "left").withColumn("parts", parts)
    part = F.pmod(F.xxhash64("simhash"), F.col("parts"))
    paired = split.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = (
        paired.where("parts = 1 or part <> other")
        .groupBy("mask", "shared", F.least("part", "other"), F.greatest("part", "other"))
        .agg(F.collect_list("simhash").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            flat = lists.flatten().to_numpy().view(np.uint64)
            ends = (lists.offsets.to_numpy() - lists.offsets[0].as_py())[1:]
            groups = sorted(np.split(flat, ends[:-1]), key=len)
            while groups:  # groups of like sizes, in planes of one width
                n, width = 1, -(-len(groups[-1]) // 64)
                while n < len(groups) and n * width < PLANES and 2 * len(groups[-n - 1]) >= len(groups[-1]):
                    n += 1
                links = np.array(list(near_links(groups[-n:], radius)), np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in links.T.copy()], ["a", "b"])
                del groups[-n:]

    return groups.mapInArrow(link, "a long, b long")


def simhash_classes(docs: DataFrame, key: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """``docs`` with ``component_id``, the smallest ``key`` that links lead to.

    ``docs`` has the column ``simhash`` of :func:`fingerprints`, written already.  Rows of
    equal fingerprints are linked, and so are repeated rows.  A null key is never the
    smallest; where a class has no other, its id is null."""
    name = unused(docs, "component_id")
    distinct = saved(docs.groupBy("simhash").agg(F.min(key).alias("least")), "prints")
    found = components(link_fingerprints(distinct, radius))
    member = distinct.join(found, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "least", F.coalesce("component", "simhash").alias("component")
    )
    least = member.groupBy("component").agg(F.min("least").alias(name))
    return docs.join(member.join(least, "component").select("simhash", name), "simhash").select(*docs.columns, name)


def hexadecimal(c: str) -> Column:
    """A long as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(c)), 16, "0")


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and class of every document."""
    docs = fingerprints(read(spark, data_dir, "documents").select("doc_id", "text"))
    return simhash_classes(saved(docs.select("doc_id", "simhash"), "simhash")).select(
        "doc_id", hexadecimal("simhash").alias("fingerprint"), "component_id"
    )
