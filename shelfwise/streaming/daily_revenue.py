"""Daily revenue and transactions per store as a stateful streaming aggregation.

The stream reads the ingested transactions table (already deduplicated
across batches, first arrival wins), keys each row by its sale day and
store, and keeps running totals in Spark's state store. A file may cover the
whole period anew, so no watermark spans the files: it would drop the early
days of a later file. The state holds one small row per store and day, which
is bounded by the calendar, not by the sales.

Output mode is update: every micro-batch writes the new running totals of
the days it touched, under its batch number. The current figure of a day is
its latest version. A day counts as final once it lies more than the lateness
allowance before the latest day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.streaming.ingest import BATCH_COLUMN, write_batch

#: Days this long before the latest one are final: sales arrive up to 30 days late.
LATE_DAYS = 30


def start_daily_store_revenue(spark: SparkSession, transactions: str, out: str,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the aggregation over the ingested transactions folder ``transactions``."""
    schema = spark.read.parquet(transactions).schema
    rows = spark.readStream.schema(schema).parquet(transactions).filter(
        F.col("transaction_date").isNotNull()).select(
        F.col("transaction_date").alias("sale_date"), "store_id", "total_amount")
    totals = rows.groupBy("sale_date", "store_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, out, batch_id)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_daily_store_revenue(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of each (sale_date, store_id) total."""
    versions = spark.read.parquet(out)
    return versions.groupBy("sale_date", "store_id").agg(
        F.max_by(F.struct("transactions", "revenue"), BATCH_COLUMN).alias("_v")
    ).select("sale_date", "store_id", "_v.transactions", "_v.revenue")


def read_final_days(spark: SparkSession, out: str, late_days: int = LATE_DAYS) -> DataFrame:
    """The totals that can no longer change: days more than ``late_days`` before the latest one."""
    totals = read_daily_store_revenue(spark, out)
    latest = totals.agg(F.max("sale_date").alias("latest"))
    return totals.join(F.broadcast(latest), F.date_diff("latest", "sale_date") > late_days).drop("latest")


def _reference_sql() -> str:
    from shelfwise.operators.transform import LOADED_TABLES_SQL

    return LOADED_TABLES_SQL + (
        "SELECT transaction_date AS sale_date, store_id, count(*) AS transactions, "
        "sum(total_amount)::DECIMAL(18,2) AS revenue FROM tx "
        "WHERE transaction_date IS NOT NULL GROUP BY transaction_date, store_id")


# Reference SQL (DuckDB) for tests: the final totals equal the batch aggregate.
STREAM_DAILY_STORE_REVENUE_SQL = _reference_sql()
