"""Split the sales feed before loading: accepted rows, and rejected ones with their faults."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from shelfwise.functions.calendar import is_date_text
from shelfwise.operators.quality import orphan_flags
from shelfwise.operators.transform import price_columns
from shelfwise.sources.published import current_folder, publish
from shelfwise.sources.raw import ORDER_COLUMNS
from shelfwise.sources.schemas import PURCHASES

FAULTS = ["bad_date", "unknown_customer", "unknown_product", "unknown_store", "wrong_amounts", "conflicting_copy"]


def content(columns: list[str]):
    """A hash of a row's values that tells a null from any other value in any column."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.xxhash64(*columns, nulls)


def purchase_faults(purchases: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """The first row of each transaction id with six flags, one for each fault.

    Copies are compared by the hash of their contents while the first row is
    found, so the feed is shuffled once and an id sent very often costs one row a task.
    """
    columns = PURCHASES.names
    firsts = purchases.withColumn("_content", content(columns)).groupBy("transaction_id").agg(
        F.min_by(F.struct(*columns), F.struct(*ORDER_COLUMNS)).alias("row"),
        (F.min("_content") != F.max("_content")).alias("conflicting_copy")).select("row.*", "conflicting_copy")
    known = orphan_flags(firsts, masters)
    agree = F.lit(True)
    for name, amount in price_columns().items():
        agree &= F.col(name).eqNullSafe(amount)
    return known.select(
        *columns, (~F.coalesce(is_date_text("transaction_date"), F.lit(False))).alias("bad_date"),
        *[F.col(f"invalid_{ref}").alias(f"unknown_{ref}") for ref in ("customer", "product", "store")],
        (~agree).alias("wrong_amounts"), "conflicting_copy")


def quarantine_purchases(purchases: DataFrame, masters: Mapping[str, DataFrame], root: str) -> None:
    """Write both sets in one pass, as partitions of one dataset that replaces the one before."""
    faulty = F.lit(False)
    for fault in FAULTS:
        faulty |= F.col(fault)
    split = purchase_faults(purchases, masters).withColumn("rejected", faulty)
    publish(purchases.sparkSession, root, lambda path: split.write.partitionBy("rejected").parquet(path))


def _read(spark: SparkSession, root: str, rejected: bool) -> DataFrame:
    flags = [StructField(name, BooleanType()) for name in [*FAULTS, "rejected"]]
    return spark.read.schema(StructType([*PURCHASES.fields, *flags])).parquet(current_folder(spark, root)) \
        .filter(F.col("rejected") == rejected)


def read_accepted(spark: SparkSession, root: str) -> DataFrame:
    """The accepted rows, as the feed had them."""
    return _read(spark, root, False).select(*PURCHASES.names)


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The rejected rows, as the feed had them, with their faults."""
    return _read(spark, root, True).drop("rejected")


def _reference_sql() -> str:
    from shelfwise.operators.transform import DATE_SQL

    def unknown(key: str, table: str) -> str:
        return f"coalesce({key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL), true)"

    return f"""
WITH f AS (SELECT *, row_number() OVER () AS o FROM purchases),
d AS (SELECT *, round(unit_price * quantity, 2)::DECIMAL(18,2) AS g FROM f
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY o) = 1),
e AS (SELECT *, round((g * discount_percentage) * 0.01, 2)::DECIMAL(18,2) AS s FROM d),
t AS (SELECT *, round((g - s) * 0.08, 2)::DECIMAL(18,2) AS tax FROM e),
c AS (SELECT transaction_id FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1 HAVING count(*) > 1),
r AS (SELECT transaction_id, {DATE_SQL.format(c="transaction_date")} IS NULL AS bad_date,
  {unknown("customer_id", "customers")} AS unknown_customer, {unknown("product_id", "products")} AS unknown_product,
  {unknown("store_id", "stores")} AS unknown_store,
  NOT (g = gross_amount AND s = discount_amount AND g - s = net_amount AND tax = tax_amount AND g - s + tax = total_amount)
    AS wrong_amounts,
  transaction_id IN (SELECT transaction_id FROM c) AS conflicting_copy FROM t)
SELECT * FROM r WHERE bad_date OR unknown_customer OR unknown_product OR unknown_store OR wrong_amounts OR conflicting_copy"""


# Reference SQL (DuckDB) for tests: the rejected rows with their faults.
QUARANTINE_PURCHASES_SQL = _reference_sql()
