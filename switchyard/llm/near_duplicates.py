"""Find near-duplicate documents with DartMinHash signatures.

A document is a weighted set of word shingles.  For every shingle, darts fall
into regions of weight in an order that only hashes decide; a dart hits the
document if it lies below the shingle's weight.  Each coordinate of the
signature is the earliest dart that hit it, so two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity, and
the darts thrown are few however large the document is.

Documents that agree in a whole band of coordinates become candidates.  In
each such bucket every document is compared with two members only: the one
with most neighbours over all bands, which is the likely original of a family
of copies, and the one of smallest id.  The similarity of each pair is then
computed exactly from the shingles, and the links joined into classes.

Where a bucket still holds several classes, its members may be similar to each
other without being similar to these two.  They are joined on their rarest
shingles: of two sets that are similar enough, the rarest shingle in common is
among the first few of either, so no such pair of a bucket is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.components import components
from switchyard.llm.tables import read, saved, unused

WORDS = 5
SIMILARITY = 0.8
SIGN_DOCS = 64  # documents signed at a time
FILTER_BITS = 1 << 26
COUNTERS = 1 << 20  # for the frequencies of shingles; a fixed size, so it can be sent to every executor
ROUNDING = 1e-6  # keeps pairs whose similarity equals the limit
BANDS, ROWS = 32, 6  # at similarity 0.8, a pair shares no band once in 16,000 times


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Shingles of texts as 64-bit hashes; remembers the hashes of frequent words."""

    def __init__(self, words: int = WORDS, max_known: int = 400_000):
        self.words, self.max_known, self.known = words, max_known, {}

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles in order, and how often each occurs.  A text of
        fewer words is one shingle; one without words has none."""
        import xxhash

        words = (text or "").lower().split()
        if not words:
            return np.zeros(0, np.uint64), np.zeros(0)
        hashes = list(map(self.known.get, words))
        if None in hashes:
            for i, h in enumerate(hashes):
                if h is None:
                    hashes[i] = h = xxhash.xxh3_64_intdigest(words[i])
                    if len(self.known) < self.max_known:
                        self.known[words[i]] = h
        h = np.array(hashes, np.uint64)
        n = max(len(h) - self.words + 1, 1)
        out = np.zeros(n, np.uint64)
        for k in range(min(self.words, len(h))):
            out = out * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
        shingles, counts = np.unique(mix(out), return_counts=True)
        return shingles, counts.astype(np.float64)


def throw(
    shingles: np.ndarray, weights: np.ndarray, before: np.ndarray, owner: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, times and owners of the darts that hit the weighted shingles before a time.

    Region r of a shingle holds weights from 2^(r-1) to 2^r, region 0 those up
    to 1.  Darts reach a region at random times, as many in a unit of time as
    it is wide; a dart counts if its place lies below the shingle's weight."""
    hits, low, high, region = [], 0.0, 1.0, 0
    while len(shingles):
        base = mix(shingles + np.uint64(region * 0x51ED270B + 1))
        time, weight, end, own = np.zeros(len(shingles)), weights, before, owner
        while len(base):
            base = mix(base + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((base >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (high - low)
            early = np.flatnonzero(time < end)
            base, time, weight, end, own = base[early], time[early], weight[early], end[early], own[early]
            dart = mix(base ^ np.uint64(0xD6E8FEB86659FD93))
            hit = low + (dart >> np.uint64(11)).astype(np.float64) * 2.0**-53 * (high - low) < weight
            hits.append((dart[hit], time[hit], own[hit]))
        more = weights > high
        shingles, weights, before, owner = shingles[more], weights[more], before[more], owner[more]
        low, high, region = high, 2 * high, region + 1
    darts, times, owners = (np.concatenate(x) for x in zip(*hits))
    return darts, times, owners


def sign_sets(sets: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """For each set of weighted shingles, the earliest dart in each of ``size`` coordinates."""
    out = np.zeros((len(sets), size), np.uint64)
    lengths = np.array([len(s) for s, _ in sets])
    shingles, weights = (np.concatenate(x) for x in zip(*sets))
    owner = np.repeat(np.arange(len(sets)), lengths)
    before = size * (np.log(size) + 3) / np.bincount(owner, weights)
    while len(owner):
        darts, times, own = throw(shingles, weights, before[owner], owner)
        order = np.argsort(times)
        place, first = np.unique((own * size + (mix(darts) % np.uint64(size)).astype(np.int64))[order], return_index=True)
        out.reshape(-1)[place] = darts[order][first]
        empty = np.bincount(place // size, minlength=len(sets)) < size
        again = empty[owner]  # more darts where a coordinate is still without one
        shingles, weights, owner = shingles[again], weights[again], owner[again]
        before *= 2
    return out


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """A key for each band of each signature."""
    keys = np.tile(np.arange(1, bands + 1).astype(np.uint64), (len(signatures), 1))
    for column in np.moveaxis(signatures.reshape(len(signatures), bands, -1), 2, 0):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def fingerprint(shingles: np.ndarray, weights: np.ndarray) -> bytes:
    """128 bits that are equal for equal weighted sets."""
    counts = mix(weights.astype(np.uint64))
    return np.array([mix(shingles + counts).sum(), (shingles * counts).sum()], np.uint64).tobytes()


def signatures(docs: DataFrame, words: int, bands: int, rows: int, weighted: bool) -> DataFrame:
    """doc_id, same (equal for equal sets of shingles), n (shingles) and the band keys."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            for start in range(0, len(batch), SIGN_DOCS):
                part = batch.iloc[start : start + SIGN_DOCS]
                sets = [shingler(text) for text in part["text"]]
                if not weighted:
                    sets = [(shingles, np.ones(len(shingles))) for shingles, _ in sets]
                keys: list = [[]] * len(sets)
                full = [i for i, (shingles, _) in enumerate(sets) if len(shingles)]
                if full:
                    for i, own in zip(full, band_keys(sign_sets([sets[i] for i in full], bands * rows), bands)):
                        keys[i] = own
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].to_numpy(), "same": [fingerprint(*x) for x in sets], "n": [int(w.sum()) for _, w in sets], "bands": keys}
                )

    return docs.mapInPandas(sign, "doc_id long, same binary, n long, bands array<long>")


def shared_buckets(heads: DataFrame) -> DataFrame:
    """A row for each document and each bucket that it shares with others."""
    filled = saved(heads.select("head", "n", F.posexplode("bands").alias("band", "key")), "bands")
    sizes = filled.groupBy("band", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return saved(filled.join(sizes, ["band", "key"]), "buckets")


def candidate_pairs(shared: DataFrame, similarity: float) -> DataFrame:
    """Pairs (doc, hub) that share a bucket and whose sizes allow the similarity."""
    known = shared.groupBy("head").agg(F.sum("members").alias("neighbours"))
    shared = saved(shared.join(known, "head"), "buckets")
    member = F.struct("neighbours", F.negative("head"), "n")
    hubs = shared.groupBy("band", "key").agg(F.max(member).alias("most"), F.max(F.struct(F.negative("head").alias("id"), "n")).alias("first"))
    most = F.struct(F.negative(F.col("most").getField("col2")).alias("hub"), F.col("most.n").alias("hub_n"))
    first = F.struct(F.negative("first.id").alias("hub"), F.col("first.n").alias("hub_n"))
    hubs = hubs.select("band", "key", F.explode(F.array_distinct(F.array(most, first))).alias("h")).select("band", "key", "h.*")
    pairs = shared.join(hubs, ["band", "key"]).where(F.col("head") != F.col("hub"))
    near = F.least("n", "hub_n") >= similarity * F.greatest("n", "hub_n")
    # of two hubs that meet, one comparison is enough
    return pairs.where(near).select(F.col("head").alias("doc"), "hub").distinct()


def filter_place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def id_filter(rows: DataFrame) -> np.ndarray:
    """A bit for each id, of a fixed size that every executor can hold.

    Only documents whose bit is set need their shingles again.  A full filter
    lets through more documents, which the join then leaves out."""
    place = filter_place("id")
    words = rows.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 64 as int))")).alias("bits"))
    found = words.toPandas()  # FILTER_BITS / 64 rows at most
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[found["word"].to_numpy("int64")] = found["bits"].to_numpy("int64").view(np.uint64)
    return out


def marked_rows(batch: pd.DataFrame, bits: np.ndarray) -> pd.DataFrame:
    """The rows whose place has its bit set."""
    place = batch.pop("place").to_numpy()
    return batch[(bits[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)]


def similar_pairs(docs: DataFrame, pairs: DataFrame, similarity: float, words: int, weighted: bool) -> DataFrame:
    """The pairs (doc, hub) whose exact weighted Jaccard similarity is high enough."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            batch = marked_rows(batch, paired.value)
            packed = []
            for text in batch["text"]:
                shingles, weights = shingler(text)
                short = (shingles >> np.uint64(32)).astype("<u4")
                packed.append((np.repeat(short, weights.astype(np.int64)) if weighted else short).tobytes())
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": packed})

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
            both = np.sort(np.concatenate([occurrences(a), occurrences(b)]))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(shared / (len(both) - shared))
        return pd.Series(out, dtype="float64")

    hubs = pairs.select(F.col("hub").alias("id"), F.col("hub").alias("hub"), F.lit(True).alias("is_hub")).distinct()
    wanted = pairs.select(F.col("doc").alias("id"), "hub", F.lit(False).alias("is_hub")).union(hubs)
    paired = docs.sparkSession.sparkContext.broadcast(id_filter(wanted))
    marked = docs.withColumn("place", filter_place("doc_id"))
    placed = saved(marked.mapInPandas(sets, "id long, shingles binary").join(wanted, "id"), "shingles")
    own = placed.where("is_hub").select("hub", F.col("shingles").alias("hub_shingles"))
    return (
        placed.where("not is_hub")
        .join(own, "hub")
        .where(jaccard("shingles", "hub_shingles") >= similarity)
        .select(F.col("id").alias("doc"), "hub")
    )


def frequencies(sets: DataFrame) -> np.ndarray:
    """How many shingles of the sets fall to each counter."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch["shingles"]), np.uint64)
            counts += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pd.DataFrame({"counts": [zlib.compress(counts.tobytes(), 1)]})

    parts = sets.select("shingles").mapInPandas(count, "counts binary").rdd
    return parts.map(lambda row: np.frombuffer(zlib.decompress(row.counts), np.int64)).treeReduce(np.add, depth=3)


def remaining_pairs(docs: DataFrame, shared: DataFrame, classes: DataFrame, similarity: float, words: int, weighted: bool) -> DataFrame:
    """Pairs (doc, hub) of different classes that may be similar enough, among
    them every such pair that shares a bucket.

    Shingles are ordered from rare to frequent.  Two sets of sizes m <= n and
    similarity s have s / (1 + s) * (m + n) shingles in common at least, so the
    first of these has no more than the others before it in either set.  Any
    order that is the same for all sets is right; a good one gives few pairs."""
    placed = shared.join(classes, F.col("head") == F.col("node"), "left").select("band", "key", "head", F.coalesce("component", "head").alias("class"))
    mixed = placed.groupBy("band", "key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    apart = saved(placed.join(mixed, ["band", "key"], "left_semi").select(F.col("head").alias("id"), "class").distinct(), "apart")
    if not apart.take(1):
        return docs.sparkSession.createDataFrame([], "doc long, hub long")
    context = docs.sparkSession.sparkContext
    chosen = context.broadcast(id_filter(apart))
    overlap = similarity / (1 + similarity)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            batch = marked_rows(batch, chosen.value)
            packed = []
            for text in batch["text"]:
                shingles, weights = shingler(text)
                if weighted:
                    repeated = np.repeat(shingles, weights.astype(np.int64))
                    first = np.repeat(np.cumsum(weights) - weights, weights.astype(np.int64))
                    shingles = mix(repeated + (np.arange(len(repeated)) - first).astype(np.uint64))
                packed.append(shingles.tobytes())
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": packed})

    marked = docs.withColumn("place", filter_place("doc_id"))
    held = saved(marked.mapInPandas(sets, "id long, shingles binary").join(apart, "id"), "shingles")
    counts = context.broadcast(frequencies(held))

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, sizes = [], []
            for packed in batch["shingles"]:
                shingles = np.frombuffer(packed, np.uint64)
                order = np.lexsort((shingles, counts.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))
                n = len(shingles)
                first.append(shingles[order[: n - int(np.ceil(similarity * n - ROUNDING)) + 1]].view(np.int64))
                sizes.append(n)
            lengths = [len(x) for x in first]
            if lengths:
                yield pd.DataFrame(
                    {
                        "shingle": np.concatenate(first),
                        "id": np.repeat(batch["id"].to_numpy(), lengths),
                        "class": np.repeat(batch["class"].to_numpy(), lengths),
                        "n": np.repeat(sizes, lengths),
                        "rest": np.concatenate([n - np.arange(k) for n, k in zip(sizes, lengths)]),
                    }
                )

    rare = saved(held.mapInPandas(rarest, "shingle long, id long, class long, n long, rest long"), "rarest")
    several = rare.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rare = saved(rare.join(several, "shingle", "left_semi"), "rarest")
    # the smaller set of a pair has more than similarity times its shingles in common, so fewer can come first
    small = rare.where(F.col("rest") >= 2 * overlap * F.col("n") - ROUNDING).alias("a")
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    near = (
        (a("shingle") == b("shingle"))
        & (a("class") != b("class"))
        & ((a("n") < b("n")) | ((a("n") == b("n")) & (a("id") < b("id"))))
        & (F.least(a("rest"), b("rest")) >= overlap * (a("n") + b("n")) - ROUNDING)
    )
    return small.join(rare.alias("b"), near).select(a("id").alias("doc"), b("id").alias("hub")).distinct()


def occurrences(ordered: np.ndarray) -> np.ndarray:
    """Each value with its number among its equals, so that repeats count apart."""
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    at = np.arange(len(ordered))
    return ordered.astype(np.uint64) << np.uint64(32) | (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)


def duplicate_classes(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    words: int = WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
    weighted: bool = False,
) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of the documents it is linked with.

    Documents are linked if their sets of word shingles have at least this
    Jaccard similarity; with ``weighted``, each shingle counts as often as it
    occurs.  Case and kinds of white space don't matter.  Texts without words,
    null ones too, are equal.  Rows without doc_id are left out; rows with the
    same doc_id and text are one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).where("doc_id is not null")
    signed = saved(signatures(docs, words, bands, rows, weighted), "signatures")
    heads = saved(signed.groupBy("same").agg(F.min("doc_id").alias("head"), F.first("n").alias("n"), F.first("bands").alias("bands")), "heads")
    shared = shared_buckets(heads)
    pairs = saved(candidate_pairs(shared, similarity), "pairs")
    classes = components(similar_pairs(docs, pairs, similarity, words, weighted).toDF("a", "b"))
    pairs = saved(remaining_pairs(docs, shared, classes, similarity, words, weighted), "pairs")
    if pairs.take(1):
        classes = components(classes.toDF("a", "b").union(similar_pairs(docs, pairs, similarity, words, weighted)))
    heads = heads.select("same", "head").join(classes, F.col("head") == F.col("node"), "left")
    heads = heads.select("same", F.coalesce("component", "head").alias("class_id"))
    return signed.select("doc_id", "same").join(heads, "same").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that have a near duplicate of smaller doc_id in their class."""
    copy = unused(docs, "copy_id")
    classes = duplicate_classes(docs, **options).where("doc_id <> class_id").select(F.col("doc_id").alias(copy)).distinct()
    return docs.join(classes, F.col("doc_id") == F.col(copy), "left_anti")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest doc_id among its near duplicates."""
    return duplicate_classes(read(spark, data_dir, "documents"))
