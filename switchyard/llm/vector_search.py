"""Exact top-k search by inner product over a bit-sliced index.

The index keeps one bitmap for each bit of each quantised component: bit i of
component d for all rows of a block.  A query's scores are sums of such slices,
shifted by the bits of its own components, and are added for all rows at once
with bitmap arithmetic.  The highest slices of the components are enough to
bound every score.  The bound of the k-th best row is read off the sum from its
most significant slice downward, and only rows that may reach it are scored
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.llm.tables import read, saved

SCALE = 1024
TOP = 10
SLICES = 8  # bits of a component that take part in the bitmap sums
BLOCK_ROWS = 8192
QUERY_ROWS, MAX_QUERY_ROWS = 256, 4096  # queries that meet a block together
QUERY_STEP = 100


def add_slices(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Slices of the sum, least significant first; ``columns[i]`` has the bitmaps worth 2^i."""
    total, carried = [], []
    i = 0
    while i < len(columns) or len(carried):
        rest = [c for c in (columns[i] if i < len(columns) else None, *carried) if c is not None and len(c)]
        stack = np.concatenate(rest) if rest else None
        carried = []
        if stack is None:
            total.append(None)
        else:
            while len(stack) > 1:  # full adders turn three bitmaps into a sum and a carry
                if len(stack) == 2:
                    stack = np.concatenate([stack, np.zeros_like(stack[:1])])
                n = len(stack) // 3
                a, b, c = stack[:n], stack[n : 2 * n], stack[2 * n : 3 * n]
                either = a ^ b
                carried.append((a & b) | (either & c))
                stack = np.concatenate([either ^ c, stack[3 * n :]])
            total.append(stack[0])
        i += 1
    return total


class Block:
    """Slices of the rows of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = self.vectors.min(0)
        above = (self.vectors - self.low).astype(np.uint64)
        self.bits = max(int(above.max()).bit_length(), 1)
        self.slices = min(SLICES, self.bits)
        self.cut = self.bits - self.slices
        padded = np.zeros((-(-len(ids) // 64) * 64, above.shape[1]), np.uint64)
        padded[: len(ids)] = above
        bits = [np.packbits((padded >> np.uint64(self.cut + i) & np.uint64(1)).astype(bool).T, axis=1) for i in range(self.slices)]
        own = np.ascontiguousarray(np.stack(bits, 1)).view(np.uint64)  # component, slice, 64 rows
        self.maps = np.stack([own, ~own])  # the second for negative factors
        real = np.zeros(len(padded), bool)
        real[: len(ids)] = True
        self.real = np.packbits(real).view(np.uint64)

    def search(self, query: np.ndarray, own_id: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best rows but ``own_id``, ties to smaller ids."""
        factor = np.abs(query)
        sign = (query < 0).astype(np.int64)
        width = int(factor.max()).bit_length()
        columns = []
        for worth in range(width + self.slices - 1):
            picked = [
                self.maps[sign[d], d, i]
                for i in range(self.slices)
                if 0 <= worth - i < width and len(d := np.flatnonzero(factor >> (worth - i) & 1))
            ]
            columns.append(np.concatenate(picked) if picked else np.zeros((0, len(self.real)), np.uint64))
        slices = [s if s is not None else np.zeros_like(self.real) for s in add_slices(columns)]
        bound = self.kth(slices, top + 1)
        # the bits left out add less than this to a sum, in units of the lowest slice used
        margin = int(factor.sum())
        rows = np.flatnonzero(np.unpackbits(self.at_least(slices, bound - margin).view(np.uint8))[: len(self.ids)])
        rows = rows[self.ids[rows] != own_id]
        scores = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:top]
        return self.ids[rows[best]], scores[best]

    def kth(self, slices: list[np.ndarray], k: int) -> int:
        """The k-th largest sum, or 0 if there are fewer rows."""
        value, above, equal = 0, 0, self.real
        for i in reversed(range(len(slices))):
            ones = equal & slices[i]
            n = int(np.bitwise_count(ones).sum())
            if above + n >= k:
                value, equal = value | 1 << i, ones
            else:
                above, equal = above + n, equal & ~slices[i]
        return value

    def at_least(self, slices: list[np.ndarray], value: int) -> np.ndarray:
        """Bitmap of the rows whose sum is not below ``value``."""
        if value <= 0:
            return self.real
        more, equal = np.zeros_like(self.real), self.real
        for i in reversed(range(len(slices))):
            if value >> i & 1:
                equal = equal & slices[i]
            else:
                more, equal = more | (equal & slices[i]), equal & ~slices[i]
        return more | equal


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and v, each component as floor(scale * x); incomplete vectors are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v"))


def packed(rows: DataFrame, name: str, size: int) -> DataFrame:
    """Rows of ``vec_id, v`` as blocks of about ``size``: name, dims, ids and vectors as bytes."""
    blocks = -(-max(rows.count(), 1) // size)

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["v"].to_numpy()).astype("<i8")
        return pd.DataFrame([(*key, group["vec_id"].to_numpy("<i8").tobytes(), vectors.tobytes())], columns=[name, "dims", f"{name}_ids", f"{name}_rows"])

    dealt = rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(name), F.size("v").alias("dims"))
    return dealt.applyInPandas(pack, f"{name} long, dims int, {name}_ids binary, {name}_rows binary")


def queries_at_once(n_queries: int, n_blocks: int, tasks: int) -> int:
    """How many queries meet a block together.

    Each meeting ships the block and builds its slices, so there are no more
    of them than give ``tasks`` tasks work, until a task would hold too much."""
    return min(max(n_queries * n_blocks // tasks, QUERY_ROWS), MAX_QUERY_ROWS)


def search(rows: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows of highest integer inner product for each query but itself:
    query_id, rank, vec_id, score.

    Both tables have vec_id and v, as ``quantised`` gives them.  Vectors are
    only compared with those of as many components.  Each block of queries
    meets each block of rows once."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                vectors = lambda data: np.frombuffer(data, "<i8").reshape(-1, row.dims)
                block = Block(np.frombuffer(row.block_ids, "<i8"), vectors(row.block_rows))
                out = []
                for query_id, query in zip(np.frombuffer(row.query_ids, "<i8").tolist(), vectors(row.query_rows)):
                    ids, scores = block.search(query, query_id, top)
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
                yield pd.concat(out)

    blocks = saved(packed(rows, "block", BLOCK_ROWS), "vectors")
    n_blocks, parallel = blocks.count(), rows.sparkSession.sparkContext.defaultParallelism
    asked = saved(packed(queries, "query", queries_at_once(queries.count(), n_blocks, 8 * parallel)), "queries")
    tasks = max(n_blocks * asked.count(), 1)
    pairs = blocks.select("block", "dims").join(asked.select("query", "dims"), "dims")  # a few numbers each
    pairs = pairs.join(blocks, ["block", "dims"]).join(asked, ["query", "dims"]).repartition(min(tasks, 10_000), "block", "query")
    found = pairs.mapInPandas(find, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth of them."""
    rows = saved(quantised(read(spark, data_dir, "embeddings")), "quantised")
    return search(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0))
