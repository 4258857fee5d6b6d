"""One-pass approximate answers for very large feeds.

Distinct counts use HyperLogLog++ sketches, percentiles and quantile
boundaries use Spark's mergeable quantile summaries; all of them combine
map-side, so no step sorts or shuffles the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.analytics import dated, year_month
from shelfwise.operators.rfm import segment_of

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_customers(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per month and over all months, in one aggregation.

    A rollup over year_month yields the monthly sketches and the grand total
    from the same pass; the total is then copied onto each month's row. It is
    at most the sum of the months, which the true figures obey as well.
    """
    rolled = dated(tx).withColumn("year_month", year_month()).rollup("year_month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.grouping("year_month").alias("_total"))
    everything = Window.partitionBy()
    total = F.least(
        F.max(F.when(F.col("_total") == 1, F.col("approx_customers"))).over(everything),
        F.sum(F.when(F.col("_total") == 0, F.col("approx_customers"))).over(everything))
    return rolled.withColumn("approx_customers_total", total).filter(F.col("_total") == 0) \
        .select("year_month", F.col("approx_customers").cast("long"),
                F.col("approx_customers_total").cast("long")).orderBy("year_month")


def approx_amount_percentiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact count and approximate 50th, 90th and 99th percentile values.

    Each percentile is an actual total_amount of the category.
    """
    return fact.groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    ).select("category", "transactions", F.col("_p")[0].alias("p50"),
             F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")).orderBy("category")


def quintile_bounds(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> dict[str, list]:
    """Four approximate quintile boundaries per metric, from one aggregation."""
    probs = [0.2, 0.4, 0.6, 0.8]
    row = metrics.agg(*[
        F.percentile_approx(c, probs, accuracy).alias(c)
        for c in ("recency_days", "frequency", "monetary_value")
    ]).first()
    return {c: list(row[c] or []) for c in ("recency_days", "frequency", "monetary_value")}


def _below(col: str, bounds: list) -> F.Column:
    count = F.lit(0)
    for b in bounds:
        count = count + F.when(F.col(col) > F.lit(b), 1).otherwise(0)
    return count


def approx_rfm_scores(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """RFM scores from approximate quintile boundaries, without sorting all customers.

    f and m are 1 + the boundaries strictly below the value; r is 5 minus the
    boundaries strictly below recency (null recency scores 5). Equal values
    get equal scores. The twelve boundaries are the only data that reach the
    driver.
    """
    bounds = quintile_bounds(metrics, accuracy)
    scored = metrics.select(
        "customer_id",
        F.when(F.col("recency_days").isNull(), 5).otherwise(
            5 - _below("recency_days", bounds["recency_days"])).cast("int").alias("r_score"),
        (1 + _below("frequency", bounds["frequency"])).cast("int").alias("f_score"),
        (1 + _below("monetary_value", bounds["monetary_value"])).cast("int").alias("m_score"),
    )
    return scored.withColumn("segment", segment_of())


def approx_top_products(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products sold in the most transactions, with their counts.

    Counting is a hash aggregation combined map-side in the scan, so the hot
    product costs one counter per task; the counts are exact, which is
    within any error bound.
    """
    return tx.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("est_count")).orderBy(
        F.desc("est_count"), F.asc("product_id")).limit(n)


def _reference_sql() -> str:
    from shelfwise.operators.transform import LOADED_TABLES_SQL

    return LOADED_TABLES_SQL + (
        "SELECT product_id, count(*) AS est_count FROM tx WHERE product_id IS NOT NULL "
        "GROUP BY product_id ORDER BY est_count DESC, product_id LIMIT 10")


# Reference SQL (DuckDB) for tests: the counts are exact, so the list is the
# exact top ten.
APPROX_TOP_PRODUCTS_SQL = _reference_sql()
