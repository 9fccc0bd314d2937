"""Remove lines that many documents share.

Most lines of a corpus occur once, so shuffling every line to count it would
be nearly all waste.  A first pass adds the lines to two Bloom filters, one of
lines seen in a document and one of lines seen in a second.  Only lines that
the second filter holds can be repeats; their digests alone are shuffled and
counted exactly, which also finds each line's first document.  The filters
grow with the number of lines up to a fixed limit.  Beyond it they fill up and
send more lines to the exact count; the result is the same.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.tables import read, saved, unused

MIN_DOCUMENTS = 10
LINE_BITS = 8  # of each filter for a line, at least
MAX_FILTER_BITS = 1 << 30  # 128 MB, enough for some 100 million lines
PIECE_WORDS = 1 << 17
POPULAR = 10_000
_WHITE = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes]:
    """Each line without outer white space and with A-Z in lower case."""
    return [line.strip(_WHITE) for line in (text or "").encode().lower().split(b"\n")]


def digests(keys: list[bytes]) -> list[bytes]:
    """128-bit digests; the empty key has none."""
    import xxhash

    return [xxhash.xxh3_128_digest(k) if k else b"" for k in keys]


def places(packed: bytes, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word and bits of each 16-byte digest in a filter of so many 64-bit words.

    The four bits of a digest lie in one word, so that adding and testing take one access each."""
    halves = np.frombuffer(packed, "<u8").reshape(-1, 2)
    bits = np.zeros(len(halves), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((halves[:, 1] >> np.uint64(shift)) & np.uint64(63))
    return (halves[:, 0] % np.uint64(words)).astype(np.int64), bits


def holds(words: np.ndarray, packed: bytes) -> np.ndarray:
    """Which of the digests the filter holds."""
    word, bits = places(packed, len(words))
    return words[word] & bits == bits


class SeenTwice:
    """Bloom filters of the digests added once and of those added again, or the same piece of both."""

    def __init__(self, once: np.ndarray, twice: np.ndarray):
        self.once, self.twice = once, twice

    def add(self, packed: bytes) -> None:
        """Adds the digests of some documents, each once for a document."""
        if not packed:
            return
        seen, counts = np.unique(np.frombuffer(packed, "V16"), return_counts=True)
        word, bits = places(seen.tobytes(), len(self.once))
        again = (counts > 1) | (self.once[word] & bits == bits)
        np.bitwise_or.at(self.twice, word[again], bits[again])
        np.bitwise_or.at(self.once, word, bits)

    def merge(self, other: SeenTwice) -> SeenTwice:
        self.twice |= other.twice | (self.once & other.once)
        self.once |= other.once
        return self

    def pieces(self) -> Iterator[tuple[int, SeenTwice]]:
        """Pieces of a fixed size with their numbers; those without a bit are left out."""
        for start in range(0, len(self.once), PIECE_WORDS):
            own = slice(start, start + PIECE_WORDS)
            if self.once[own].any():
                yield start // PIECE_WORDS, SeenTwice(self.once[own], self.twice[own])

    def __getstate__(self) -> tuple[bytes, bytes]:
        return zlib.compress(self.once.tobytes(), 1), zlib.compress(self.twice.tobytes(), 1)

    def __setstate__(self, state: tuple[bytes, bytes]) -> None:
        self.once, self.twice = (np.frombuffer(zlib.decompress(s), np.uint64).copy() for s in state)


def suited_bits(n_lines: int) -> int:
    """Size of a filter for so many lines, up to a limit that every executor can hold."""
    return min(max(1 << (LINE_BITS * n_lines).bit_length(), 64), MAX_FILTER_BITS)


def seen_twice(docs: DataFrame, filter_bits: int) -> np.ndarray:
    """The filter of the lines that several documents may hold.

    Each task fills filters of its own.  They are merged piece by piece in other
    tasks, and only the finished second filter reaches the driver."""
    words = filter_bits // 64

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = SeenTwice(np.zeros(words, np.uint64), np.zeros(words, np.uint64))
        for batch in batches:
            waiting: list[bytes] = []
            for text in batch["text"]:
                waiting += set(digests(line_keys(text))) - {b""}
                if len(waiting) > 50_000:
                    seen.add(b"".join(waiting))
                    waiting = []
            seen.add(b"".join(waiting))
        for number, piece in seen.pieces():
            yield pd.DataFrame({"number": [number], "piece": [pickle.dumps(piece)]})

    parts = docs.select("text").mapInPandas(build, "number long, piece binary").rdd
    merged = parts.map(lambda row: (row.number, pickle.loads(row.piece))).reduceByKey(SeenTwice.merge, -(-words // PIECE_WORDS))
    out = np.zeros(words, np.uint64)
    for number, piece in merged.mapValues(lambda seen: zlib.compress(seen.twice.tobytes(), 1)).collect():
        piece = np.frombuffer(zlib.decompress(piece), np.uint64)
        out[number * PIECE_WORDS :][: len(piece)] = piece
    return out


def repeated_lines(docs: DataFrame, min_documents: int, filter_bits: int | None) -> DataFrame:
    """A row for each document and distinct line of it that at least
    ``min_documents`` documents hold: doc_id, line (digest), first_doc."""
    text = F.coalesce("text", F.lit(""))
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    n_lines = docs.agg(F.sum(breaks + 1)).first()[0]
    if not n_lines:
        return docs.sparkSession.createDataFrame([], "doc_id long, line binary, first_doc long")
    seen = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, filter_bits or suited_bits(n_lines)))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, lines = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = list(set(digests(line_keys(text))) - {b""})
                if own:
                    held = [d for d, hit in zip(own, holds(seen.value, b"".join(own)).tolist()) if hit]
                    ids += [doc_id] * len(held)
                    lines += held
            yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "line": lines})

    found = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(suspects, "doc_id long, line binary"), "lines")
    counted = found.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc"))
    counted = saved(counted.where(F.col("n") >= min_documents), "counts")
    # fewer than POPULAR lines can each make up more than this part of the rows; their rows stay where they are
    popular = F.col("n") > found.count() // POPULAR
    few = F.broadcast(counted.where(popular))
    others = found.join(few, "line", "left_anti").join(counted.where(~popular), "line")
    return found.join(few, "line").unionByName(others).drop("n")


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    filter_bits: int | None = None,
) -> DataFrame:
    """``docs`` with the lines gone from ``text`` that at least ``min_documents`` documents hold.

    Lines are equal if they are so without outer white space and with A-Z in
    lower case; lines without a character are never dropped.  With
    ``keep_first``, the document of the smallest doc_id that holds a line
    keeps it, at its first place there.  Adds n_lines and n_dropped, in place
    of columns of these names.  A null text is one empty line and becomes an
    empty text; a document that loses every line has an empty text too.  Rows
    with equal doc_id count as documents of their own, and lose the same lines.
    """
    key, gone = unused(docs, "line_doc"), unused(docs, "lines_gone")
    lists = (
        repeated_lines(docs, min_documents, filter_bits)
        .withColumn("first", F.col("doc_id").eqNullSafe(F.col("first_doc")) & F.lit(keep_first))
        .groupBy(F.col("doc_id").alias(key))
        .agg(F.collect_set(F.concat("line", F.col("first").cast("int").cast("string").cast("binary"))).alias(gone))
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, lists):
            text = text or ""
            if drop is None or not len(drop):
                out.append((text, text.count("\n") + 1, 0))
                continue
            left = {bytes(d)[:16]: bytes(d)[16:] == b"1" for d in drop}
            lines, kept = text.split("\n"), []
            for line, digest in zip(lines, digests(line_keys(text))):
                if digest not in left or left[digest]:
                    kept.append(line)
                    if digest in left:
                        left[digest] = False
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    result = unused(docs, "lines_cut")
    joined = docs.join(lists, F.col("doc_id").eqNullSafe(F.col(key)), "left").withColumn(result, cut("text", gone))
    added = {c: F.col(result)[c] for c in ("text", "n_lines", "n_dropped")}
    return joined.withColumns(added).drop(key, gone, result)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and the digest of the text left to it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
