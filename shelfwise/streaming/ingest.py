"""Ingest the sales feed as a stream into the durable transactions table.

First arrival wins, across and within micro-batches, where arrival order is
(micro-batch time, file path, row index). Spark's state store remembers
every transaction id's first arrival: a streaming aggregation keyed by the
id keeps min(arrival) and the latest micro-batch time the id was seen. In
update mode each micro-batch reports only the ids it touched, so an id is
new exactly when its first arrival belongs to the current micro-batch. The
batch's own files are then read again and the rows at those first-arrival
positions are enriched and written under the batch number.

Work per micro-batch grows with the batch, not with the sink: the state is
looked up per id, and the sink is only appended to. Spark's checkpoint
records which input and state were committed, and a replayed batch
overwrites only its own partition with identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.transform import CLEAN_COLUMNS, enrich_lines
from shelfwise.sources.raw import strip_order, with_file_order
from shelfwise.sources.schemas import PURCHASES

BATCH_COLUMN = "_batch"


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed (a folder or glob of Parquet files) as a stream with arrival order."""
    reader = spark.readStream.schema(PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_file_order(reader.parquet(source))


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Per transaction id: its first arrival and the latest micro-batch time it was seen.

    ``current_timestamp()`` is fixed for a micro-batch and recorded in the
    checkpoint, so a replayed batch sees the same value.
    """
    batch_time = F.current_timestamp()
    return feed.filter(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        F.struct(batch_time.alias("at"), F.col("_file"), F.col("_row")).alias("arrival"),
        batch_time.alias("seen_at"),
    ).groupBy("transaction_id").agg(
        F.min("arrival").alias("first"), F.max("seen_at").alias("last_seen"))


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Replace partition ``_batch=batch_id`` of ``sink`` with ``df`` (idempotent on replay)."""
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(sink)


def is_published(spark: SparkSession, sink: str, batch_id: int) -> bool:
    """Whether ``sink`` already holds this micro-batch."""
    try:
        spark.read.parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")
    except AnalysisException:
        return False
    return True


def ingest_batch(touched: DataFrame, batch_id: int, products: DataFrame, sink: str) -> None:
    """Load the ids first seen in this micro-batch, re-reading only the batch's files.

    A replayed batch that is in the sink already stays untouched: streams that
    read the sink would take rewritten files for new sales.
    """
    spark = touched.sparkSession
    if is_published(spark, sink, batch_id):
        return
    new = touched.filter(F.col("first.at") == F.col("last_seen")).select(
        "transaction_id", F.col("first._file").alias("_file"), F.col("first._row").alias("_row")
    ).persist()
    try:
        files = [r[0] for r in new.select("_file").distinct().collect()]
        if not files:
            # No new ids: nothing to write, and a replay of this batch finds none either.
            return
        rows = with_file_order(spark.read.schema(PURCHASES).parquet(*files))
        firsts = rows.join(new, ["transaction_id", "_file", "_row"], "left_semi")
        write_batch(enrich_lines(strip_order(firsts), products).select(*CLEAN_COLUMNS),
                    sink, batch_id)
    finally:
        new.unpersist()


def start_ingest(spark: SparkSession, source: str, products: DataFrame, sink: str,
                 checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what is there and stops."""
    touched = first_arrivals(read_feed(spark, source, max_files_per_trigger))
    writer = touched.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: ingest_batch(batch, batch_id, products, sink)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The loaded transactions in the sink, without the batch column."""
    return spark.read.parquet(sink).drop(BATCH_COLUMN)


def _reference_sql() -> str:
    from shelfwise.operators.transform import LOADED_TABLES_SQL

    return LOADED_TABLES_SQL + (
        "SELECT transaction_id, transaction_date, customer_id, product_id, store_id, quantity, "
        "total_amount, payment_method, transaction_datetime, year, month, profit, profit_margin "
        "FROM tx")


# Reference SQL (DuckDB) for tests: once the whole feed has been read, the
# sink holds exactly the loaded transactions.
STREAM_INGEST_PURCHASES_SQL = _reference_sql()
