"""Customers and transactions for outside analysts: no personal data, joins intact, rare customers hidden."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.money import MONEY, money_sum
from shelfwise.operators.exports import TRANSACTION_EXPORT_COLUMNS
from shelfwise.operators.transform import LOADED_TABLES_SQL
from shelfwise.sources.published import current_folder, publish

GROUP = ["state", "customer_segment"]
_SHA256_BLOCK = 64


def pseudonym(customer_id: Column, secret: str) -> Column:
    """HMAC-SHA-256 of an id under a secret, as lower-case hex; null stays null.

    Without the secret, ids cannot be tried out one by one against a key.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    key = secret.encode()
    if len(key) > _SHA256_BLOCK:
        import hashlib

        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, customer_id.cast("binary")), 256))), 256)


def hide_rare(customers: DataFrame, k: int) -> DataFrame:
    """Set state and segment to null where fewer than ``k`` customers share them; null is a value like any other."""
    rare = customers.groupBy(*GROUP).count().filter(F.col("count") < k).select(
        *[F.col(c).alias(f"_{c}") for c in GROUP], F.lit(True).alias("_rare"))
    same = F.col("state").eqNullSafe(F.col("_state")) & F.col("customer_segment").eqNullSafe(F.col("_customer_segment"))
    return customers.join(rare, same, "left").select(
        "customer_key", *[F.when(F.col("_rare").isNull(), F.col(c)).alias(c) for c in GROUP])


def write_pseudonymised(customers: DataFrame, transactions: DataFrame, root: str, secret: str, k: int = 10) -> None:
    """Write both tables as one result that replaces the one before.

    ``customers`` has one row per customer, ``transactions`` is the loaded
    transactions table. Keys of the same id agree between runs with the same
    secret. Sales of ids that are no customer are published too.
    """
    people = hide_rare(customers.select(pseudonym(F.col("customer_id"), secret).alias("customer_key"), *GROUP), k)
    sales = transactions.select(*[pseudonym(F.col(c), secret).alias("customer_key") if c == "customer_id" else F.col(c)
                                  for c in TRANSACTION_EXPORT_COLUMNS])

    def write(path: str) -> None:
        people.write.parquet(f"{path}/customers")
        sales.write.parquet(f"{path}/transactions")

    publish(customers.sparkSession, root, write)


def read_pseudonymised(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The current customers and transactions."""
    path = current_folder(spark, root)
    return spark.read.parquet(f"{path}/customers"), spark.read.parquet(f"{path}/transactions")


def group_sales(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers, transactions and revenue per state and segment, from the published tables."""
    bought = transactions.filter("customer_key is not null").groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("n"), money_sum("total_amount").alias("spent"))
    return customers.join(bought, "customer_key", "left").groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(money_sum("spent"), F.lit(0).cast(MONEY)).alias("revenue"))


# Reference SQL (DuckDB) for tests: the groups of the published tables with k = 10.
PSEUDONYMISED_EXTRACTS_SQL = LOADED_TABLES_SQL + """
, sized AS (SELECT *, count(*) OVER (PARTITION BY state, customer_segment) >= 10 AS common FROM cust)
SELECT CASE WHEN common THEN state END AS state, CASE WHEN common THEN customer_segment END AS customer_segment,
  count(*) AS customers, sum(total_purchases)::BIGINT AS transactions, sum(lifetime_value)::DECIMAL(18,2) AS revenue
FROM sized GROUP BY 1, 2"""
