"""Incremental loads: merge a new batch of the sales feed into the loaded
transactions table, and fold its new transactions into customer lifetimes.

Transactions table: Parquet partitioned by ``_load`` (the load id). A merge
inserts the first row of each id not loaded by another load; ids already
present keep their stored row, as the first occurrence wins. Rewriting a
load's own partition makes a replay of the same load harmless, and merging
an already loaded batch under a new id inserts nothing.

Customer lifetimes: each applied load publishes a complete new version of
the table and then records (load id, version) in an append-only ledger.
Readers take the latest recorded version, so a load is either fully
visible or not at all, and a load already in the ledger is skipped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.dedup import first_of_new_keys
from shelfwise.operators.transform import CLEAN_COLUMNS, enrich_lines
from shelfwise.sources.raw import strip_order

LOAD_COLUMN = "_load"
LIFETIME_COLUMNS = ["customer_id", "total_purchases", "lifetime_value", "first_purchase",
                    "last_purchase", "customer_tenure_days"]


def _read_or_none(spark: SparkSession, path: str, fmt: str = "parquet",
                  schema: str | None = None) -> DataFrame | None:
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        df = reader.format(fmt).load(path)
        df.limit(1).collect()
        return df
    except AnalysisException:
        return None


def merge_transactions(spark: SparkSession, table: str, batch: DataFrame, products: DataFrame,
                       load_id: str) -> DataFrame:
    """Insert the batch's new transaction ids into ``table``; returns the inserted rows.

    ``batch`` holds raw purchase rows with their arrival order.
    """
    batch = batch.filter(F.col("transaction_id").isNotNull())
    stored = _read_or_none(spark, table)
    others = None if stored is None else stored.filter(F.col(LOAD_COLUMN) != load_id)
    firsts = strip_order(first_of_new_keys(batch, "transaction_id", others))
    rows = enrich_lines(firsts, products).select(*CLEAN_COLUMNS)
    rows.withColumn(LOAD_COLUMN, F.lit(load_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_COLUMN).parquet(table)
    return spark.read.parquet(table).filter(F.col(LOAD_COLUMN) == load_id).drop(LOAD_COLUMN)


def read_transactions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop(LOAD_COLUMN)


def lifetime_delta(transactions: DataFrame) -> DataFrame:
    """Per customer: purchases, value, first and last date of ``transactions``."""
    return transactions.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("d_purchases"),
        F.sum("total_amount").alias("d_value"),
        F.min("transaction_date").alias("d_first"),
        F.max("transaction_date").alias("d_last"),
    )


def _ledger(root: str) -> str:
    return f"{root.rstrip('/')}/_ledger"


def _version(root: str, load_id: str) -> str:
    return f"{root.rstrip('/')}/versions/{load_id}"


def _applied(spark: SparkSession, root: str) -> DataFrame | None:
    return _read_or_none(spark, _ledger(root), "json", "load_id string, seq long")


def read_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """The latest published version of the customer lifetime table."""
    latest = _applied(spark, root).orderBy(F.desc("seq")).first()
    return spark.read.parquet(_version(root, latest["load_id"]))


def _publish(spark: SparkSession, root: str, load_id: str, table: DataFrame) -> None:
    ledger = _applied(spark, root)
    seq = 0 if ledger is None else (ledger.agg(F.max("seq")).first()[0] or 0) + 1
    table.write.mode("overwrite").parquet(_version(root, load_id))
    spark.createDataFrame([(load_id, seq)], "load_id string, seq long").write.mode("append") \
        .json(_ledger(root))


def init_lifetimes(spark: SparkSession, root: str, customers: DataFrame, load_id: str = "initial"
                   ) -> None:
    """Publish a first version: the loaded customers' lifetime columns."""
    ledger = _applied(spark, root)
    if ledger is not None and ledger.filter(F.col("load_id") == load_id).count():
        return
    _publish(spark, root, load_id, customers.select(*LIFETIME_COLUMNS))


def upsert_lifetimes(spark: SparkSession, root: str, new_transactions: DataFrame,
                     load_id: str) -> bool:
    """Fold ``new_transactions`` into the existing customers' lifetime figures.

    Purchases and value add up, first and last purchase take the min and
    max, tenure is recomputed. Customers not in the table are not added.
    Returns False when ``load_id`` was applied before (nothing changes).
    """
    ledger = _applied(spark, root)
    if ledger is not None and ledger.filter(F.col("load_id") == load_id).count():
        return False
    current = read_lifetimes(spark, root)
    delta = lifetime_delta(new_transactions)
    first = F.least("first_purchase", "d_first")
    last = F.greatest("last_purchase", "d_last")
    merged = current.join(delta, "customer_id", "left").select(
        "customer_id",
        (F.col("total_purchases") + F.coalesce("d_purchases", F.lit(0))).cast("long")
        .alias("total_purchases"),
        (F.col("lifetime_value") + F.coalesce("d_value", F.lit(0))).cast("decimal(18,2)")
        .alias("lifetime_value"),
        first.alias("first_purchase"), last.alias("last_purchase"),
        F.datediff(last, first).alias("customer_tenure_days"),
    )
    _publish(spark, root, load_id, merged)
    return True
