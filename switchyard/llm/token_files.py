"""Write token ids as Huffman-coded files and read them back.

One code serves the whole corpus.  It is made from global counts of the ids,
canonical, so that only the lengths of the codes need storing, and limited in
length, so that one table lookup decodes an id.  The files are Parquet folders:
``codes`` has the code lengths, and each row of ``blocks`` is a block of
documents in ascending order that can be read by itself.  Every ``MARK`` ids
of a document the block notes the bit offset, so all stretches between marks
are decoded side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.llm.tables import WORD_TOKENIZER, read, saved, scratch, tokenizer_path
from switchyard.llm.tokens import encoder

END_ID = 1
MAX_BITS = 20
MARK = 512
SLICE_IDS = 1 << 19  # ids counted or compressed together
BLOCK_WORDS = 1 << 18  # 32-bit words in a block: 1 MB


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of the best prefix code for positive counts with no code over ``limit`` bits."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} ids need codes of more than {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.float64)[order]
    level, real = leaves, []
    for _ in range(limit - 1):  # pair up the items of a level, and merge the pairs with the leaves
        even = len(level) // 2 * 2
        merged = np.concatenate([leaves, level[0:even:2] + level[1:even:2]])
        by_weight = np.argsort(merged, kind="stable")
        real.append(by_weight < n)
        level = merged[by_weight]
    sorted_lengths, chosen = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(real):
        own = int(is_leaf[:chosen].sum())
        sorted_lengths[:own] += 1
        chosen = 2 * (chosen - own)
    sorted_lengths[:chosen] += 1
    lengths = np.zeros(n, np.int64)
    lengths[order] = sorted_lengths
    return lengths


class Code:
    """The canonical code for ids with these lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, sizes = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.bits = int(sizes.max(initial=1))
        width = np.int64(1) << (self.bits - sizes)
        first = np.cumsum(width) - width
        self.length = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.value = np.zeros(len(self.length), np.uint64)
        self.length[self.ids], self.value[self.ids] = sizes, (first >> (self.bits - sizes)).astype(np.uint64)
        self.id_at = np.repeat(self.ids, width).astype(np.uint32)
        self.length_at = np.repeat(sizes, width)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of some documents, with their numbers of ids (at least one each).

        Each document becomes big-endian 32-bit words of its own.  Returned are all
        words, the number of each document's, and the bit offset of every id in its
        document."""
        size = self.length[ids]
        end = np.cumsum(size)
        last = np.cumsum(counts) - 1
        bits = np.diff(end[last], prepend=0)
        start = end - size - np.repeat(end[last] - bits, counts)
        words = bits + 31 >> 5
        word = (start >> 5) + np.repeat(np.cumsum(words) - words, counts)
        both = self.value[ids] << (64 - (start & 31) - size).astype(np.uint64)
        out = np.zeros(int(words.sum()) + 1, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.add.reduceat(both >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(both & np.uint64(0xFFFFFFFF), first)
        return out[:-1].astype(">u4"), words, start

    def decode(self, words: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of all stretches, each from a bit offset and with a count, one after the other."""
        order = np.argsort(-counts, kind="stable")
        at, left = starts[order].copy(), counts[order]
        padded = np.concatenate([words.astype(np.uint64), np.zeros(2, np.uint64)])
        pairs = padded[:-1] << np.uint64(32) | padded[1:]
        out = np.zeros((int(left[0]) if len(left) else 0, len(left)), np.uint32)
        shift = np.uint64(64 - self.bits)
        for step in range(len(out)):
            n = int(np.searchsorted(-left, -step, "left"))
            place = at[:n]
            index = (pairs[place >> 5] << (place & 31).astype(np.uint64)) >> shift
            out[step, :n] = self.id_at[index]
            at[:n] += self.length_at[index]
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        by_stretch = out.T[back]
        return by_stretch[np.arange(by_stretch.shape[1]) < counts[:, None]]


def token_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """doc_id and ids, packed as 32-bit integers; a null text is an empty one."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            packed = [ids.astype("<u4").tobytes() + end for _, ids in encoder(tokenizer).encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(encode, "doc_id long, ids binary")


def flat_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed ids, and how many each row has."""
    ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    return np.frombuffer(packed.buffers()[2], "<u4")[ends[0] // 4 : ends[-1] // 4], np.diff(ends) // 4


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_IDS) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in parts of about ``size`` packed ids, as these take much more room unpacked."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["ids"]).to_numpy(zero_copy_only=False).astype(np.int64)) // (4 * size)
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(s, e - s) for s, e in zip(edges, edges[1:]) if e > s)


def write_ids(documents: DataFrame, path: str) -> None:
    """Writes ``documents`` (doc_id, ids packed as 32-bit integers, at least one
    for each) under ``path``, in ascending order of doc_id, nulls first."""
    spark = documents.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in slices(batches):
            own = np.bincount(flat_ids(batch["ids"])[0])
            if len(own) > len(total):
                own, total = total, own
            total[: len(own)] += own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = documents.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = counts.orderBy("id").toPandas()  # no longer than the vocabulary
    ids, lengths = table["id"].to_numpy(), code_lengths(table["n"].to_numpy())
    codes = pd.DataFrame({"id": ids.astype("int64"), "bits": lengths.astype("int64")})
    spark.createDataFrame(codes, "id long, bits long").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast((ids, lengths))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Bounds from doc_id alone: a range shuffle would compress every document twice, once for its sample.
    bounds = documents.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*shared.value)
        for batch in slices(batches):
            ids, counts = flat_ids(batch["ids"])
            words, n_words, start = code.encode(ids, counts)
            packed, ends = words.tobytes(), (4 * np.cumsum(n_words)).tolist()
            marked = [start[e - n : e : MARK].astype("<u4").tobytes() for e, n in zip(np.cumsum(counts).tolist(), counts.tolist())]
            doc_ids = batch["doc_id"].fill_null(-(2**63)).to_numpy(zero_copy_only=False)
            columns = [
                pa.array(np.searchsorted(bounds, doc_ids).astype(np.int32)),
                batch["doc_id"],
                pa.array(counts.astype(np.int64)),
                pa.array([packed[s:e] for s, e in zip([0, *ends], ends)], pa.binary()),
                pa.array(marked, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "n", "words", "marks"])

    def block(part: int, number: int, rows: list) -> pd.DataFrame:
        doc_ids, counts, words, marks = zip(*rows)
        base = np.cumsum([0, *(8 * len(w) for w in words[:-1])])
        marks = [np.frombuffer(m, "<u4").astype("<i8") + b for m, b in zip(marks, base)]
        fields = (part, number, sum(counts), list(doc_ids), list(counts), np.concatenate(marks).tobytes(), b"".join(words))
        return pd.DataFrame([fields], columns=["part", "block", "n_ids", "doc_ids", "counts", "marks", "words"])

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, rows, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, n, words, marks in batch.itertuples(index=False, name=None):
                rows.append((None if pd.isna(doc_id) else int(doc_id), n, words, marks))
                size += len(words) // 4
                if size >= BLOCK_WORDS:
                    yield block(part, number, rows)
                    number, rows, size = number + 1, [], 0
        if rows:
            yield block(part, number, rows)

    schema = "part int, block int, n_ids long, doc_ids array<long>, counts array<long>, marks binary, words binary"
    (
        documents.select("doc_id", "ids")
        .mapInArrow(compress, "part int, doc_id long, n long, words binary, marks binary")
        .repartitionById(parts, F.col("part"))
        .drop("part")
        .sortWithinPartitions("doc_id", "n", "words")
        .mapInPandas(blocks, schema)
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of the documents under ``path``."""
    table = spark.read.parquet(f"{path}/codes").toPandas()
    shared = spark.sparkContext.broadcast((table["id"].to_numpy(), table["bits"].to_numpy()))
    stored = spark.read.parquet(f"{path}/blocks")
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.sum("n").over(before().orderBy("part")).alias("before_part"))
    inside = F.sum("n_ids").over(before("part").orderBy("block"))
    starts = stored.select("part", "block", inside.alias("before_block")).join(parts, "part")
    start = F.coalesce("before_part", F.lit(0)) + F.coalesce("before_block", F.lit(0))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row] for name in batch.schema.names}
                counts = np.array(at["counts"].as_py(), np.int64)
                stretches = -(-counts // MARK)
                sizes = np.full(int(stretches.sum()), MARK)
                sizes[np.cumsum(stretches) - 1] = counts - (stretches - 1) * MARK
                words = np.frombuffer(at["words"].as_py(), ">u4")
                ids = code.decode(words, np.frombuffer(at["marks"].as_py(), "<i8"), sizes).astype("<u4")
                ends = np.cumsum(counts)
                packed = [ids[e - n : e].tobytes() for e, n in zip(ends.tolist(), counts.tolist())]
                columns = [pa.array(at["doc_ids"].as_py(), pa.int64()), pa.array(ends - counts + at["start"].as_py()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    placed = stored.join(starts.select("part", "block", start.alias("start")), ["part", "block"])
    return placed.select("start", "doc_ids", "counts", "marks", "words").mapInArrow(expand, "doc_id long, start long, ids binary")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files, and what the files hold of each."""
    path = scratch(spark, "token-files")
    documents = saved(token_ids(read(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER)), "ids")
    write_ids(documents, path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_ids(spark, path).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
