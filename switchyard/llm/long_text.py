"""Encode texts of any length with byte-level BPE, long ones in parallel.

A text longer than a span is halved until every part is short enough, and the
parts are encoded by different tasks.  Neighbouring results are then joined in
a tree.  Cutting can only have changed ids near a cut, so the text of a few ids
on either side is encoded again; the window grows until its outermost ids on
both sides are those already there, and then the joined ids are exactly those
of the uncut text.  Texts of one span take no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.tables import BYTE_TOKENIZER, read, tokenizer_path
from switchyard.llm.tokens import TextEncoder, encoder

SPAN = 32_768  # characters
WINDOW = 8  # ids on either side of a cut at first
AGREE = 2  # outermost ids of a window that must come out unchanged


def halves(text: str, span: int, special: tuple[str, ...] = ()) -> list[str]:
    """The text in parts of about ``span`` characters at most; no cut divides a special token."""
    if len(text) <= span:
        return [text]
    middle = len(text) // 2
    for token in special:
        found = text.find(token, max(middle - len(token) + 1, 0), middle + len(token) - 1)
        if 0 <= found < middle:
            middle = found or found + len(token)
            break
    if middle >= len(text):
        return [text]
    return halves(text[:middle], span, special) + halves(text[middle:], span, special)


def join(code: TextEncoder, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ids of the text of ``left`` followed by that of ``right``."""
    before = after = WINDOW
    while True:
        before, after = min(before, len(left)), min(after, len(right))
        window = np.concatenate([left[len(left) - before :], right[:after]])
        text = code.decode_bytes(window)
        whole_left, whole_right = before == len(left), after == len(right)
        try:
            ids = code.encode_text(text.decode())
        except UnicodeDecodeError:  # the window starts or ends inside a character
            ids = np.zeros(0, np.uint32)
        agrees_left = whole_left or np.array_equal(ids[:AGREE], window[:AGREE])
        agrees_right = whole_right or np.array_equal(ids[-AGREE:], window[-AGREE:])
        if len(ids) >= 2 * AGREE and agrees_left and agrees_right or whole_left and whole_right:
            return np.concatenate([left[: len(left) - before], ids, right[after:]])
        grown = len(ids) == 0
        before = before if agrees_left and not grown else 2 * before + 1
        after = after if agrees_right and not grown else 2 * after + 1
        if agrees_left and agrees_right and not grown:
            before, after = 2 * before + 1, 2 * after + 1


def join_all(code: TextEncoder, parts: list[np.ndarray]) -> np.ndarray:
    """Neighbours joined pair by pair until one is left."""
    while len(parts) > 1:
        pairs = [join(code, a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0]


def encode_texts(docs: DataFrame, tokenizer: str, span: int = SPAN) -> DataFrame:
    """doc_id and ids (packed 32-bit integers) of every row; a null text is an empty one.

    The ids are those of the tokenizers library for the whole text, special
    tokens in the text included.  Rows may share a doc_id, or have none."""
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    long = F.length("text") > span

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [ids.astype("<u4").tobytes() for _, ids in encoder(tokenizer).encode(batch.column("text"))]
            columns = [batch.column(c) for c in batch.schema.names if c != "text"]
            names = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], [*names, "ids"])

    @F.pandas_udf("array<string>")
    def parts(texts: pd.Series) -> pd.Series:
        special = tuple(encoder(tokenizer).special)
        return texts.map(lambda text: halves(text, span, special))

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ordered = [np.frombuffer(ids, "<u4") for ids in rows.sort_values("part")["ids"]]
        ids = join_all(encoder(tokenizer), ordered).astype("<u4").tobytes()
        return pd.DataFrame({"doc_id": rows["doc_id"].iloc[:1].astype("Int64"), "ids": [ids]})

    short = narrow.where(~long).mapInArrow(encode, "doc_id long, ids binary")
    named = narrow.where(long).withColumn("row", F.monotonically_increasing_id())
    spread = named.select("row", "doc_id", F.posexplode(parts("text")).alias("part", "text"))
    coded = spread.repartition("row", "part").mapInArrow(encode, "row long, doc_id long, part int, ids binary")
    return short.union(coded.groupBy("row").applyInPandas(merge, "doc_id long, ids binary"))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids of every document, and of the text decoded from them."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        code = encoder(tokenizer)
        decimal = {i: b"%d," % i for i in code.token_bytes}
        for batch in batches:
            rows = []
            for packed in batch["ids"]:
                ids = np.frombuffer(packed, "<u4")
                listed = b"".join(map(decimal.__getitem__, ids.tolist()))[:-1]
                text = code.decode_bytes(ids).decode("utf-8", "replace")
                rows.append((len(ids), sha256(listed).hexdigest(), sha256(text.encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode_texts(read(spark, data_dir, "documents"), tokenizer).mapInPandas(digest, schema)
