"""Loading raw lines into the clean tables, in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.plans.common import JobRun, run_dir
from switchyard.sources import ingest
from switchyard.sources.tables import Tables, table_path
from switchyard.streaming import sales_stream, upsert


def sales_line_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean sales table from the raw sales lines of ``data_dir``."""
    run = JobRun(spark, "sales_line_ingest", data_dir, ["txn_lines"], out_dir)
    clean = ingest.sales_line_ingest(spark, table_path(data_dir, "txn_lines"), f"{run.path}/sales", f"{run.path}/quarantine")
    run.finish()
    return clean


def basket_line_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean basket table from the raw basket lines of ``data_dir``."""
    run = JobRun(spark, "basket_line_ingest", data_dir, ["basket_lines"], out_dir)
    clean = ingest.basket_line_ingest(spark, table_path(data_dir, "basket_lines"), f"{run.path}/baskets", f"{run.path}/quarantine")
    run.finish()
    return clean


def sales_line_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the sales lines of ``data_dir`` into the clean sales table
    (processing what has arrived, then stopping) and return the table."""
    out = out_dir or run_dir(spark, "sales_line_stream_ingest", data_dir)
    query = sales_stream.start_sales_stream(
        spark, table_path(data_dir, "txn_lines"), f"{out}/sales", f"{out}/quarantine", f"{out}/_checkpoint"
    )
    query.awaitTermination()
    return sales_stream.read_clean_sales(spark, f"{out}/sales")


def daily_sales_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the sales lines of ``data_dir`` into the daily summary, batch
    by batch as files arrive, and return the summary."""
    out = out_dir or run_dir(spark, "daily_sales_upsert", data_dir)
    t = Tables(spark, data_dir)
    query = upsert.start_daily_summary_stream(
        spark,
        table_path(data_dir, "txn_lines"),
        t.article_assortment,
        f"{out}/lines",
        f"{out}/summary",
        f"{out}/_checkpoint",
    )
    query.awaitTermination()
    return upsert.read_summary(spark, f"{out}/summary")
