"""RFM customer analysis: recency, frequency and monetary value, their
quintile scores, the segments drawn from them, and summaries.

By default recency is the age of a customer's *first* purchase (days from
the earliest purchase to ``as_of``), so r = 5 marks the most recently
acquired customers; ``recency="last"`` gives the textbook reading (days
since the latest purchase). Scores are exact n-tiles with ties broken by
customer id, computed without a single-partition sort (see ``ranking``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import mean_money, money_sum
from shelfwise.operators.ranking import ntile

RECENCY_MODES = ("first", "last")

# Segment rules, first match wins: (segment, condition on r, f and m scores).
SEGMENT_RULES = [
    ("Champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("Loyal Customers", "r_score >= 3 AND f_score >= 3"),
    ("Promising", "r_score >= 4 AND f_score <= 2"),
    ("At Risk", "r_score <= 2 AND f_score >= 3"),
    ("Lost", "r_score <= 2 AND f_score <= 2"),
]
OTHER_SEGMENT = "Regular"


def rfm_metrics(tx: DataFrame, as_of: str | date = "2024-12-31",
                recency: str = "first") -> DataFrame:
    """Per customer (null ids as one customer): recency_days, frequency, monetary_value.

    Transaction ids are unique in loaded transactions, so frequency is a row
    count, which combines map-side even for the guest account.
    """
    if recency not in RECENCY_MODES:
        raise ValueError(f"recency must be one of {RECENCY_MODES}")
    age = F.datediff(F.lit(str(as_of)).cast("date"), F.col("transaction_date"))
    pick = F.max if recency == "first" else F.min
    return tx.groupBy("customer_id").agg(
        pick(age).cast("int").alias("recency_days"),
        F.count("transaction_id").alias("frequency"),
        money_sum("total_amount").alias("monetary_value"),
    )


def metrics_of_lifetime(lifetime: DataFrame, as_of: str | date = "2024-12-31") -> DataFrame:
    """``rfm_metrics`` by first purchase, from the lifetime figures of all customers."""
    return lifetime.select(
        "customer_id", F.datediff(F.lit(str(as_of)).cast("date"), "first_purchase").alias("recency_days"),
        F.col("total_purchases").alias("frequency"), F.col("lifetime_value").alias("monetary_value"))


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Three independent exact n-tiles: recency descending (null last), frequency and
    monetary value ascending; ties by customer id, null id first."""
    key = F.col("customer_id").asc_nulls_first()
    scored = ntile(metrics, [F.col("recency_days").desc_nulls_last(), key], tiles, "r_score")
    scored = ntile(scored, [F.col("frequency").asc_nulls_first(), key], tiles, "f_score")
    scored = ntile(scored, [F.col("monetary_value").asc_nulls_first(), key], tiles, "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary_value",
                         "r_score", "f_score", "m_score")


def segment_of():
    """The RFM segment of the three score columns; the first matching rule wins."""
    expr = None
    for label, cond in SEGMENT_RULES:
        expr = F.when(F.expr(cond), label) if expr is None else expr.when(F.expr(cond), label)
    return expr.otherwise(OTHER_SEGMENT)


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Each scored customer with its segment (scores and metrics kept)."""
    return scores.withColumn("segment", segment_of())


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Per segment: customers, mean and total monetary value; largest total first."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        mean_money("monetary_value").alias("avg_lifetime_value"),
        money_sum("monetary_value").alias("total_segment_value"),
    ).orderBy(F.desc("total_segment_value"), F.asc("segment"))


def customer_profile(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Loaded customers with their RFM scores and segment (null for non-buyers)."""
    rfm = segments.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "r_score", "f_score", "m_score", F.col("segment").alias("rfm_segment"))
    return customers.select(
        "customer_id", "customer_segment", "total_purchases", "lifetime_value", "last_purchase"
    ).join(rfm, "customer_id", "left")


# Reference SQL (DuckDB) for tests, over ``transform.LOADED_TABLES_SQL``.

def _reference_sql():
    from shelfwise.functions.money import mean_sql
    from shelfwise.operators.transform import LOADED_TABLES_SQL as W

    def metrics(pick: str) -> str:
        return f"""
, metrics AS (SELECT customer_id, {pick}(DATE '2024-12-31' - transaction_date)::INT AS recency_days,
        count(DISTINCT transaction_id) AS frequency, round(sum(total_amount), 2) AS monetary_value
        FROM tx GROUP BY customer_id),
scores AS (SELECT *,
  ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id ASC NULLS FIRST)::INT AS r_score,
  ntile(5) OVER (ORDER BY frequency ASC, customer_id ASC NULLS FIRST)::INT AS f_score,
  ntile(5) OVER (ORDER BY monetary_value ASC NULLS FIRST, customer_id ASC NULLS FIRST)::INT AS m_score
  FROM metrics),
segs AS (SELECT *, CASE
  WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
  WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
  WHEN r_score >= 4 AND f_score <= 2 THEN 'Promising'
  WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
  WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
  ELSE 'Regular' END AS segment FROM scores)
"""

    first, last = W + metrics("max"), W + metrics("min")
    return (
        first + "SELECT * FROM metrics",
        first + "SELECT * FROM scores",
        first + "SELECT customer_id, r_score, f_score, m_score, segment FROM segs",
        first + f"""SELECT segment, count(*) AS customer_count,
  {mean_sql("monetary_value")} AS avg_lifetime_value,
  round(sum(monetary_value), 2) AS total_segment_value
FROM segs GROUP BY segment ORDER BY total_segment_value DESC, segment""",
        first + """SELECT segment, count(*) AS customer_count FROM segs GROUP BY segment
ORDER BY customer_count DESC, segment""",
        last + "SELECT customer_id, recency_days, r_score, f_score, m_score, segment FROM segs",
        first + """SELECT c.customer_id, c.customer_segment, c.total_purchases, c.lifetime_value,
  c.last_purchase, s.r_score, s.f_score, s.m_score, s.segment AS rfm_segment
FROM cust c LEFT JOIN segs s ON c.customer_id = s.customer_id""",
    )


(RFM_METRICS_SQL, RFM_SCORES_SQL, RFM_SEGMENTS_SQL, RFM_SUMMARY_SQL, SEGMENT_COUNTS_SQL,
 RFM_SEGMENTS_LAST_PURCHASE_SQL, CUSTOMER_PROFILE_SQL) = _reference_sql()
