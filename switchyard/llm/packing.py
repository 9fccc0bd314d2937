"""Pack tokenised documents into training sequences of a fixed length.

Documents are dealt into cells of a bounded number of pieces, so that each task
packs one cell by itself; the cells are large enough for their histograms of
lengths to be alike.  In a cell, lengths are rounded up to a grid, and all
patterns of up to four grid lengths that fill a sequence exactly are
enumerated.  Non-negative least squares finds how often to repeat each pattern
so that the patterns together use up the histogram.  The counts are rounded,
the patterns filled with real pieces, and what is left over goes, longest
first, where it fits best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.tables import WORD_TOKENIZER, read, saved, tokenizer_path, unused
from switchyard.llm.tokens import encoder

CAPACITY = 4096
END_ID = 1
GRID = 64
CELL_PIECES = 10_000


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as token pieces of at most ``capacity``: doc_id, piece, start, length, ids_crc32.

    Each document ends with ``end_id``; a null text is an empty one.  Only
    longer documents are cut, into full pieces and a rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            doc_ids = batch.column("doc_id").to_pylist()
            for i, ids in encoder(tokenizer).encode(batch.column("text")):
                ids = np.concatenate([ids, end]).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_ids[i], piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


@lru_cache
def patterns(grid: int = GRID, documents: int = 4) -> np.ndarray:
    """How many pieces of each grid length every full pattern has, a column for each pattern."""
    found: list[tuple[int, ...]] = []

    def extend(chosen: tuple[int, ...], left: int) -> None:
        if not left:
            found.append(chosen)
        elif len(chosen) < documents:
            slots = documents - len(chosen)
            for size in range(min(left, chosen[-1] if chosen else left), (left - 1) // slots, -1):
                extend((*chosen, size), left - size)

    extend((), grid)
    table = np.zeros((grid + 1, len(found)))
    for column, sizes in enumerate(found):
        np.add.at(table[:, column], list(sizes), 1)
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by growing and mending a set of active columns."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-7 * max(1.0, float(np.abs(a.T @ b).max(initial=0.0)))
    for _ in range(steps):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            columns = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[columns] = solved
                break
            low = solved <= 0
            old = x[columns]
            step = (old[low] / np.maximum(old[low] - solved[low], 1e-300)).min()
            x[columns] = old + step * (solved - old)
            active[columns[(x[columns] <= 1e-12) & low]] = False
            x[~active] = 0
    return x


class Shelf:
    """Numbers filed under a size, with the nearest used size found by bit arithmetic."""

    def __init__(self) -> None:
        self.filed: dict[int, list[int]] = {}
        self.used = 0

    def put(self, size: int, number: int) -> None:
        self.filed.setdefault(size, []).append(number)
        self.used |= 1 << size

    def take(self, size: int) -> int:
        own = self.filed[size]
        number = own.pop()
        if not own:
            self.used ^= 1 << size
        return number

    def largest(self, most: int) -> int:
        """The largest used size up to ``most``, or -1."""
        return (self.used & ((2 << most) - 1)).bit_length() - 1

    def smallest(self, least: int) -> int:
        """The smallest used size from ``least``, or -1."""
        above = self.used >> least
        return least + (above & -above).bit_length() - 1 if above else -1


def assign(lengths: np.ndarray, capacity: int = CAPACITY, grid: int = GRID) -> np.ndarray:
    """A sequence number for each piece; no sequence exceeds the capacity.

    The last place of a pattern takes the longest piece that really fits, and
    so does any room left then, which makes good the rounding of the lengths."""
    bins = -(-lengths * grid // capacity)
    table = patterns(grid)
    histogram = np.bincount(bins, minlength=grid + 1).astype(float)
    weight = np.arange(grid + 1) / grid  # a long piece left over costs more than a short one
    repeats = non_negative_least_squares(table * weight[:, None], histogram * weight)
    rounded_up = max(int(bins.sum()) * capacity / grid, 1)
    repeats = np.rint(repeats * lengths.sum() / rounded_up).astype(int)

    waiting = Shelf()
    for piece, length in enumerate(lengths.tolist()):
        waiting.put(length, piece)
    sequence, rooms, opened = np.zeros(len(lengths), np.int64), Shelf(), 0
    widest = [np.repeat(np.arange(grid + 1), column.astype(int))[::-1].tolist() for column in table.T]
    for column in sorted(np.flatnonzero(repeats).tolist(), key=lambda c: widest[c], reverse=True):
        *sizes, _ = widest[column]
        for _ in range(repeats[column]):
            room = capacity
            for size in sizes:
                if (length := waiting.largest(min(room, size * capacity // grid))) > 0:
                    sequence[waiting.take(length)] = opened
                    room -= length
            while (length := waiting.largest(room)) > 0:
                sequence[waiting.take(length)] = opened
                room -= length
            if room < capacity:
                rooms.put(room, opened)
                opened += 1
    while (length := waiting.largest(capacity)) > 0:
        room = rooms.smallest(length)
        if room < 0:
            room, number, opened = capacity, opened, opened + 1
        else:
            number = rooms.take(room)
        sequence[waiting.take(length)] = number
        rooms.put(room - length, number)
    return sequence


def pack(pieces: DataFrame, capacity: int = CAPACITY, cell_pieces: int = CELL_PIECES) -> DataFrame:
    """``pieces`` (doc_id, piece, length of 1 to ``capacity``, and more) with
    sequence_id and the gapless offset of each piece in its sequence.

    Where ``pieces`` has a column of an added name, the added one gets underscores.
    Pieces that are equal in doc_id and piece keep places of their own."""
    pieces = saved(pieces, "pieces")
    cells = max(1, round(pieces.count() / cell_pieces))
    cell, sequence, offset = (unused(pieces, c) for c in ("pack_cell", "sequence_id", "offset"))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, `{sequence}` long, `{offset}` long"

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns=cell).sort_values(["doc_id", "piece"], ignore_index=True)
        rows[sequence] = (int(key[0]) << 32) + assign(rows["length"].to_numpy(), capacity)
        rows[offset] = rows.groupby(sequence)["length"].cumsum() - rows["length"]
        return rows

    dealt = pieces.withColumn(cell, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(cells)))
    return dealt.groupBy(cell).applyInPandas(fill, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each token piece of each document lies: a row for each piece."""
    return pack(document_pieces(docs, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER))
