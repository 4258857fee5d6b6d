"""Acquisition cohorts: who came in a month, and how many of them buy again later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import pct
from shelfwise.plans.checkpoints import write_intermediate


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """One row per cohort and month from its first to the latest month with purchases, idle ones included.

    A customer's cohort is the month of the earliest purchase. Refunds are not
    purchases. Each customer's months are gathered once (there are only as many
    as the calendar has), so the feed is shuffled by customer a single time.
    """
    month = F.year("transaction_date") * 12 + F.month("transaction_date") - 1
    bought = transactions.filter("customer_id is not null and transaction_date is not null and quantity > 0") \
        .select("customer_id", month.alias("month"))
    months = bought.groupBy("customer_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = write_intermediate(
        months.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_customers")), "cohorts")  # at most a row for each two months

    latest = active.agg(F.max("month").alias("latest"))
    grid = active.filter("month = cohort").select("cohort", F.col("active_customers").alias("cohort_size")) \
        .join(F.broadcast(latest)).select("cohort", "cohort_size", F.explode(F.sequence("cohort", "latest")).alias("month"))
    filled = grid.join(active, ["cohort", "month"], "left").withColumn("active_customers", F.coalesce("active_customers", F.lit(0).cast("long")))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1)
    return filled.select(
        name.alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_since"), "cohort_size", "active_customers",
        pct(F.col("active_customers").cast("decimal(18,2)"), F.col("cohort_size").cast("decimal(18,2)")).alias("retention_pct")) \
        .orderBy("cohort_month", "months_since")


def _reference_sql() -> str:
    from shelfwise.operators.transform import LOADED_TABLES_SQL

    return LOADED_TABLES_SQL + """,
b AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS m FROM tx
      WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity > 0),
f AS (SELECT customer_id, min(m) AS c FROM b GROUP BY customer_id),
n AS (SELECT c, count(*) AS size FROM f GROUP BY c),
g AS (SELECT n.*, unnest(generate_series(c, (SELECT max(m) FROM b), INTERVAL 1 MONTH))::DATE AS m FROM n),
a AS (SELECT f.c, b.m, count(*) AS k FROM b JOIN f USING (customer_id) GROUP BY f.c, b.m)
SELECT strftime(g.c, '%Y-%m') AS cohort_month, datediff('month', g.c, g.m)::INT AS months_since, size AS cohort_size,
       coalesce(k, 0) AS active_customers,
       (((coalesce(k, 0)::HUGEINT * 20000 + size) // (2 * size))::DECIMAL(38,0) / 100)::DECIMAL(18,2) AS retention_pct
FROM g LEFT JOIN a ON a.c = g.c AND a.m = g.m ORDER BY 1, 2"""


# Reference SQL (DuckDB) for tests.
COHORT_RETENTION_SQL = _reference_sql()
