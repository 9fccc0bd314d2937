"""Whiten embeddings: turn them so that their parts are uncorrelated and vary alike.

Each task reduces its centred vectors, block by block, to one small triangular
matrix by QR; these are merged the same way until one is left, which has the
covariance of all vectors without ever forming products of large numbers.
Its singular values and vectors give the directions (see ``bidiagonal``).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.bidiagonal import right_singular
from switchyard.llm.tables import read, saved, unused

COMPONENTS = 16
MERGED = 64  # triangular matrices that one task merges
SCALE, SHIFT = 64, 1_000_000  # of the whole numbers that the query makes of embeddings


class Whitening(NamedTuple):
    """What turns a vector x of whole numbers into its whitened parts."""

    n: int  # distinct vectors that it was fitted to
    sums: np.ndarray  # their sum in each dimension
    scaled: np.ndarray  # one column for each component: direction over standard deviation
    explained: np.ndarray  # share of the variance of each component

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exactly."""
        return self.n * x - self.sums

    def parts(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.scaled


def matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as rows."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def triangle(fit: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of all vectors less their mean."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, len(sums)))
        for batch in batches:
            if len(batch):
                r = np.linalg.qr(np.vstack([r, (n * matrix(batch[column]) - sums) / n]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "r": [r.ravel()]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        stacked = np.concatenate(rows.sort_values("part")["r"].to_list()).reshape(-1, len(sums))
        return pd.DataFrame({"part": rows["part"].iloc[:1] // MERGED, "r": [np.linalg.qr(stacked, mode="r").ravel()]})

    schema = "part long, r array<double>"
    parts = saved(fit.select(column).mapInArrow(reduce, schema), "triangles")
    most = parts.agg(F.max("part")).first()[0]
    while most:
        parts = saved(parts.groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(merge, schema), "triangles")
        most //= MERGED
    rows = np.array(parts.first()["r"]).reshape(-1, len(sums))
    return np.vstack([rows, np.zeros((len(sums) - len(rows), len(sums)))])


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> tuple[Whitening, DataFrame] | None:
    """The whitening of the distinct vectors of a column of equally long lists of longs, and these vectors.

    Directions in which they don't vary are left out.  None if there is no vector."""
    fit = saved(vectors.select(column).distinct(), "vectors")
    totals = fit.select(F.posexplode(column)).groupBy("pos").agg(F.count(F.lit(1)), F.sum("col")).orderBy("pos").collect()
    if not totals:
        return None
    n, sums = totals[0][1], np.array([t[2] for t in totals])
    r = triangle(fit, column, n, sums)
    squares, directions = right_singular(r, components)
    return Whitening(n, sums, directions.T * np.sqrt(n / squares), squares / max((r**2).sum(), np.finfo(float).tiny)), fit


def identity_error(fit: DataFrame, column: str, whitening: Whitening) -> float:
    """Largest absolute entry of the covariance of the whitened vectors less the identity."""
    size = whitening.scaled.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            parts = whitening.parts(matrix(batch[column])) if len(batch) else np.zeros((0, size))
            total += parts.T @ parts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["entry", "total"])

    sums = fit.select(column).mapInArrow(products, "entry long, total double").groupBy("entry").agg(F.sum("total"))
    found = dict(sums.collect())  # as many as components, squared
    covariance = np.array([found[i] for i in range(size * size)]).reshape(size, size) / whitening.n
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def whiten(vectors: DataFrame, column: str, components: int = COMPONENTS) -> DataFrame:
    """``vectors`` with one row for each row and component.

    ``column`` has lists of longs.  Added are ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors), ``deviation`` (the sum over dimensions of the square of n times
    the distance from the mean, exactly; null if it is too large for a long), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error``; where a name is taken, the
    added one gets underscores.

    Rows that are null, or whose list is empty or not of the most common length (the longer
    one of equals), are left out.  Repeated vectors count once in the fit and give equal rows.
    There are no rows if fewer than two distinct vectors are left."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    names = [unused(vectors, c) for c in added]
    types = ["int", "long", "long", "double", "double", "double"]
    empty = vectors.select("*", *(F.lit(None).cast(t).alias(c) for c, t in zip(names, types))).where(F.lit(False))
    if common is None:
        return empty
    vectors = vectors.where(F.size(column) == common["size"])
    whitening, fit = fit_whitening(vectors, column, components)
    size = whitening.scaled.shape[1]
    if not size:
        return empty
    error = identity_error(fit, column, whitening)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch[column])
            centred = whitening.centred(x)
            fits = (centred.astype(np.float64) ** 2).sum(1) < 2.0**63 - 2.0**20
            deviation = pa.array((centred**2).sum(1), mask=~fits)
            row = pa.array(np.repeat(np.arange(len(x)), size))
            columns = [
                *(c.take(row) for c in batch.columns),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), whitening.n)),
                deviation.take(row),
                pa.array(whitening.parts(x).ravel()),
                pa.array(np.tile(whitening.explained, len(x))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names])

    return vectors.mapInArrow(add, empty.schema)


def whole_numbers(vector: str, scale: int = SCALE, shift: int = SHIFT) -> Column:
    """The entries as long: floor(scale * entry) + shift; null if the list or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + shift))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened parts of every embedding."""
    rows = read(spark, data_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("x"))
    return whiten(rows.where("x is not null"), "x").drop("x")
