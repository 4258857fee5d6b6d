"""Daily store revenue from a feed in which a transaction can be sent again with corrections.

Every distinct version of a transaction counts from its first arrival (file name,
then row), and the version that arrived last stands for the transaction. A
resent copy of any earlier version therefore changes nothing. A streaming
aggregation keeps the first arrival of each version in Spark's state store, and each
micro-batch writes the versions it touched under its batch number. The
totals are taken over the latest versions, so a correction takes back what it
replaces wherever it was counted: on another date, or in another store.

Batch boundaries, late rows and replays do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.calendar import parse_date
from shelfwise.functions.money import MONEY
from shelfwise.plans.quarantine import content
from shelfwise.sources.schemas import PURCHASES
from shelfwise.streaming.ingest import read_feed, write_batch


def versions(feed: DataFrame) -> DataFrame:
    """Each distinct version of a transaction with its first arrival."""
    return feed.filter(F.col("transaction_id").isNotNull()).select(
        "transaction_id", content(PURCHASES.names).alias("version"), parse_date("transaction_date").alias("sale_date"), "store_id",
        "total_amount", F.struct("_file", "_row").alias("arrival")) \
        .groupBy("transaction_id", "version", "sale_date", "store_id", "total_amount").agg(F.min("arrival").alias("arrival"))


def start_corrected_revenue(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the feed ``source`` (a folder or pattern) and keep its versions in ``out``; resumes from ``checkpoint``."""
    writer = versions(read_feed(spark, source, max_files_per_trigger)).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, out, batch_id)).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


def read_corrected_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Transactions, corrected ones among them and revenue per sale date and store, as last corrected."""
    # A version is written again whenever a copy arrives; its first arrival counts.
    known = spark.read.parquet(out).groupBy("transaction_id", "version").agg(
        F.min(F.struct("arrival", "sale_date", "store_id", "total_amount")).alias("v"))
    latest = known.groupBy("transaction_id").agg(F.max("v").alias("v"), (F.count(F.lit(1)) > 1).alias("corrected"))
    return latest.filter("v.sale_date is not null").groupBy("v.sale_date", "v.store_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("corrected").alias("corrected"),
        F.sum("v.total_amount").cast(MONEY).alias("revenue"))


def _reference_sql() -> str:
    from shelfwise.operators.transform import DATE_SQL

    columns = ", ".join(PURCHASES.names)
    return f"""
WITH f AS (SELECT *, row_number() OVER () AS o FROM purchases),
v AS (SELECT {columns}, min(o) AS o FROM f WHERE transaction_id IS NOT NULL GROUP BY ALL),
l AS (SELECT *, {DATE_SQL.format(c="transaction_date")} AS sale_date, count(*) OVER (PARTITION BY transaction_id) > 1 AS c FROM v
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY o DESC) = 1)
SELECT sale_date, store_id, count(*) AS transactions, count(*) FILTER (c) AS corrected, sum(total_amount)::DECIMAL(18,2) AS revenue
FROM l WHERE sale_date IS NOT NULL GROUP BY ALL"""


# Reference SQL (DuckDB) for tests: once the whole feed has been read.
STREAM_CORRECTED_REVENUE_SQL = _reference_sql()
