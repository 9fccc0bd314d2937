"""Write pages as WARC archives, index them, and read records by byte range.

An archive is read only after an index of it exists: a first pass hops from
header to header and notes offset, length, URL and digest of each record,
without reading the payloads.  Later reads select from the index, sort by
place, and fetch neighbouring records with one request.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.llm.tables import read, saved, scratch, text_or_empty

REVISIT_BYTES = 1000  # payloads from this size are stored once
READ_BYTES = 8 << 20  # fetched at a time at most, but for larger records
GAP_BYTES = 64 << 10  # unwanted bytes that cost less than another request
AHEAD_BYTES = 1 << 20  # read at a time while indexing, for the headers of many small records
_END = "\r\n\r\n"
INDEX = "file string, offset long, length long, url string, digest string, record_type string, page_id long, refers_to long"


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) to files under ``path``.

    Of equal payloads of at least ``revisit_bytes``, the one with the largest
    page_id is stored and the others refer to it.  A null html is an empty payload.
    page_id identifies a page; rows that share one are records of their own, and what
    refers to their payload reads it from each.  Other columns are ignored."""
    html = text_or_empty("html")
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    copies = rows.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = saved(copies.where("n > 1").select("digest", "first"), "copies")
    rows = rows.join(broadcast_if_bounded(copies), "digest", "left")
    revisit = (F.col("size") >= revisit_bytes) & (F.col("first") != F.col("page_id"))
    revisit = F.coalesce(revisit, F.lit(False))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("page_id"))),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, line("WARC-Refers-To", page(F.col("first")))).otherwise(""),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))).otherwise(""),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    # two line ends close every record, so a text file with them as separator is an archive
    rows.select(record.alias("value")).write.option("lineSep", _END).text(path)


def open_file(uri: str):
    """A stream on a file of any store that pyarrow knows."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    return store.open_input_file(path)


def header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:] if ": " in line)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record in the archives under ``path``, as in ``INDEX``."""
    number = lambda uri: int(uri.rsplit(":", 1)[1].rstrip(">")) if uri else None

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, size in zip(batch["path"], batch["length"]):
                rows, offset, data, start = [], 0, b"", 0
                with open_file(uri) as file:
                    while offset < size:
                        want, end = AHEAD_BYTES, data.find(_END.encode(), offset - start) if offset < start + len(data) else -1
                        while end < 0:
                            data, start = file.read_at(min(want, size - offset), offset), offset
                            end, want = data.find(_END.encode()), want * 4
                        own = header_fields(data[offset - start : end])
                        length = end + 4 - (offset - start) + int(own["Content-Length"])
                        rows.append(
                            (uri, offset, length, own.get("WARC-Target-URI"), own["WARC-Payload-Digest"].removeprefix("sha1:"),
                             own["WARC-Type"], number(own["WARC-Record-ID"]), number(own.get("WARC-Refers-To")))
                        )
                        offset += length + len(_END)
                        if len(rows) == 50_000:
                            yield frame(rows)
                            rows = []
                yield frame(rows)

    def frame(rows: list) -> pd.DataFrame:
        names = [c.split(" ")[0] for c in INDEX.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    return files.repartition("path").mapInPandas(scan, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """page_id and payload (bytes) of the records in ``index``."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, rows in batch.groupby("file", sort=False):
                with open_file(uri) as file:
                    for run in runs(rows.sort_values("offset")):
                        start, end = run[0][0], max(offset + length for offset, length, _ in run)
                        data = file.read_at(end - start, start)
                        records = [data[o - start : o - start + n] for o, n, _ in run]
                        payloads = [r[r.index(_END.encode()) + 4 :] for r in records]
                        yield pd.DataFrame({"page_id": pd.array([p for *_, p in run], "Int64"), "payload": payloads})

    def runs(rows: pd.DataFrame) -> Iterator[list[tuple]]:
        """Neighbouring records that one request fetches."""
        run: list[tuple] = []
        for row in rows[["offset", "length", "page_id"]].itertuples(index=False, name=None):
            if run and (row[0] > run[-1][0] + run[-1][1] + GAP_BYTES or row[0] + row[1] - run[0][0] > READ_BYTES):
                yield run
                run = []
            run.append(row)
        if run:
            yield run

    stretch = F.floor(F.col("offset") / READ_BYTES)
    placed = index.select("file", "offset", "length", "page_id").repartition("file", stretch)
    return placed.sortWithinPartitions("file", "offset").mapInPandas(fetch, "page_id long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives, and what reading these gives for each."""
    path = scratch(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), path)
    index = saved(index_archives(spark, path), "archive-index")
    stored = read_records(index.where("record_type = 'response'"))
    stored = stored.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    wanted = index.select("page_id", "record_type", "refers_to", F.coalesce("refers_to", "page_id").alias("holder"))
    return wanted.join(stored.withColumnRenamed("page_id", "holder"), "holder").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
