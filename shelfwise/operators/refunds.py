"""Refunds checked against what the customer still held of the product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.affinity import GUEST
from shelfwise.plans.checkpoints import write_intermediate


def refund_check(transactions: DataFrame) -> DataFrame:
    """One row per refund: the units it returns, those held before it, and whether they cover it.

    Earlier means a smaller transaction id, since ids follow sale time. Only
    products that a customer refunded take part. The rows are range-partitioned
    by customer, product and id, so a pair with very many sales spans several
    partitions; each partition's balance is carried on to the next ones.
    """
    pair = ["customer_id", "product_id"]
    sales = transactions.filter(F.col("customer_id") != GUEST).select(*pair, "transaction_id", F.col("quantity").cast("long"))
    refunded = sales.filter("quantity < 0").select(*pair).distinct()
    blocks = write_intermediate(
        sales.join(refunded, pair, "left_semi").repartitionByRange(*pair, "transaction_id")
        .withColumn("block", F.spark_partition_id()), "balances")

    earlier = Window.partitionBy(*pair).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.groupBy(*pair, "block").agg(F.sum("quantity").alias("change")) \
        .select(*pair, "block", F.sum("change").over(earlier).alias("carried")).filter("carried is not null")
    within = Window.partitionBy(*pair, "block").orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, -1)
    running = blocks.withColumn("before", F.sum("quantity").over(within)).filter("quantity < 0")
    held = F.coalesce("before", F.lit(0)) + F.coalesce("carried", F.lit(0))
    return running.join(carried, [*pair, "block"], "left").select(
        "transaction_id", *pair, (-F.col("quantity")).alias("units_refunded"), held.alias("units_held")) \
        .withColumn("covered", F.col("units_held") >= F.col("units_refunded"))


def _reference_sql() -> str:
    from shelfwise.operators.transform import LOADED_TABLES_SQL

    return LOADED_TABLES_SQL + f""",
h AS (SELECT *, coalesce(sum(quantity) OVER (PARTITION BY customer_id, product_id ORDER BY transaction_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS held FROM tx WHERE customer_id <> '{GUEST}')
SELECT transaction_id, customer_id, product_id, -quantity::BIGINT AS units_refunded, held AS units_held,
       held >= -quantity AS covered FROM h WHERE quantity < 0"""


# Reference SQL (DuckDB) for tests.
REFUND_CHECK_SQL = _reference_sql()
