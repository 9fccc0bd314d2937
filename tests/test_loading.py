"""Ingest, streaming ingest and the daily merge are idempotent and complete.

The sales lines are made up for the tests: repeated deliveries, a line that
arrives weeks late, and lines with missing values.
"""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from switchyard.operators.checks import CatalogError, catalog_integrity_check
from switchyard.sources.ingest import split_bad_lines, collapse_repeats, SALES_REQUIRED
from switchyard.sources.schemas import TXN_LINES
from switchyard.streaming import merge, sales_stream, upsert

D = dt.date
T0 = dt.datetime(2022, 3, 1, 1, 0, 0)


def line(customer, article, day, volume, loaded_hours, division="1005", amount=5.0):
    return (customer, article, day, division, "D100", amount, 1.0, volume, T0 + dt.timedelta(hours=loaded_hours))


BATCHES = [
    [line("1", "a1", D(2022, 2, 28), 1.0, 0), line(None, "a2", D(2022, 2, 28), 2.0, 1), line("2", "a1", D(2022, 2, 28), None, 2)],
    [line("1", "a1", D(2022, 2, 28), 1.0, 30), line("3", "a3", D(2022, 3, 1), 3.5, 31)],
    [line("4", "a1", D(2022, 1, 10), 0.7, 60), line("3", "a3", D(2022, 3, 1), 3.5, 61), line("5", "a2", D(2022, 3, 1), 1.0, 62, "1030")],
]


def _write_batches(spark, folder, batches):
    """Each batch arrives as one new file in the folder."""
    for rows in batches:
        spark.createDataFrame(rows, TXN_LINES).coalesce(1).write.mode("append").parquet(folder)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _expected(spark, batches):
    every = spark.createDataFrame([r for b in batches for r in b], TXN_LINES)
    good, _ = split_bad_lines(every, SALES_REQUIRED)
    return _sorted(collapse_repeats(good, TXN_LINES).collect())


def test_stream_matches_batch_and_restarts_cleanly(spark, tmp_path):
    src = tmp_path / "src"
    _write_batches(spark, str(src), BATCHES[:2])
    out = tmp_path / "out"
    args = (str(out / "sales"), str(out / "quarantine"), str(out / "ck"))

    def run():
        sales_stream.start_sales_stream(spark, str(src), *args, max_files_per_trigger=1).awaitTermination()
        return _sorted(sales_stream.read_clean_sales(spark, args[0]).collect())

    assert run() == _expected(spark, BATCHES[:2])
    assert run() == _expected(spark, BATCHES[:2])
    _write_batches(spark, str(src), BATCHES[2:] + BATCHES[1:2])
    got = run()
    assert got == _expected(spark, BATCHES)
    assert len(got) == len(set(got))
    reasons = {r["reason"] for r in sales_stream.read_quarantine(spark, args[1]).collect()}
    assert reasons == {"missing_volume"}


def test_a_stop_in_the_middle_of_an_overwrite_loses_no_line(spark, tmp_path, monkeypatch):
    src, out = tmp_path / "src", tmp_path / "out"
    _write_batches(spark, str(src), BATCHES[:1])
    args = (str(out / "sales"), str(out / "quarantine"), str(out / "ck"))
    sales_stream.start_sales_stream(spark, str(src), *args).awaitTermination()
    whole, calls = merge.replace_partitions, []

    def stopped(rows, table_dir, schema, date_col="txn_date"):
        calls.append(1)
        if len(calls) == 1:  # the one that a start repeats
            return whole(rows, table_dir, schema, date_col)
        for day in {r[0] for r in rows.select(date_col).distinct().collect()}:
            shutil.rmtree(f"{table_dir}/{date_col}={day}", ignore_errors=True)  # what an overwrite does first
        raise RuntimeError("stopped on purpose")

    _write_batches(spark, str(src), BATCHES[1:])
    monkeypatch.setattr(merge, "replace_partitions", stopped)
    with pytest.raises(Exception, match="stopped on purpose"):
        sales_stream.start_sales_stream(spark, str(src), *args).awaitTermination()
    monkeypatch.setattr(merge, "replace_partitions", whole)
    assert merge.finish_merge(spark, args[0], TXN_LINES)
    assert _sorted(sales_stream.read_clean_sales(spark, args[0]).collect()) == _expected(spark, BATCHES)
    sales_stream.start_sales_stream(spark, str(src), *args).awaitTermination()
    assert _sorted(sales_stream.read_clean_sales(spark, args[0]).collect()) == _expected(spark, BATCHES)


def test_daily_summary_is_order_free(spark, tmp_path):
    assortment = spark.createDataFrame([("a1", "A"), ("a3", "C")], "article_id string, assortment string")
    frames = [spark.createDataFrame(b, TXN_LINES) for b in BATCHES]

    def apply(order, name):
        lines, summary = str(tmp_path / name / "lines"), str(tmp_path / name / "summary")
        for i in order:
            upsert.merge_daily_batch(spark, frames[i], assortment, lines, summary)
        return _sorted(upsert.read_summary(spark, summary).collect())

    forward = apply([0, 1, 2], "forward")
    assert forward == apply([2, 1, 1, 0, 2], "shuffled")
    every = spark.createDataFrame([r for b in BATCHES for r in b], TXN_LINES)
    want = upsert.summarise(
        every.filter((F.col("division") == "1005") & (F.col("amount") > 0) & (F.col("quantity") > 0))
        .select(*upsert.LINE_SCHEMA.fieldNames()).distinct(),
        assortment,
    )
    assert forward == _sorted(want.collect())


def test_repeated_catalog_article_fails(spark):
    assortment = spark.createDataFrame([("a1", "A"), ("a1", "B")], "article_id string, assortment string")
    hierarchy = spark.createDataFrame([("A", "n", "Poultry")], "assortment string, node string, product_group string")
    with pytest.raises(CatalogError):
        catalog_integrity_check(assortment, hierarchy)
