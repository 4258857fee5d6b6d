"""The report's analytical queries over loaded transactions and the sales fact.

All of them aggregate first and then work on the small aggregated result:
grouped sums combine map-side, so a hot product or customer never lands on
one task, and shares of a total use a window over the handful of groups,
not a second scan of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import month_name
from shelfwise.functions.money import (
    MONEY, hundred, margin_on_total, mean_money, mean_of, money, money_sum, pct, ratio, wide_sum,
)

GRAINS = ("month_of_year", "year_month")


def dated(tx: DataFrame) -> DataFrame:
    """Rows with a parsed sale date; undated rows carry no month."""
    return tx.filter(F.col("transaction_date").isNotNull())


def year_month(year: str = "year", month: str = "month"):
    """yyyy-MM label of a (year, month) pair."""
    return F.format_string("%04d-%02d", F.col(year), F.col(month))


def overall_performance(tx: DataFrame, grain: str = "month_of_year") -> DataFrame:
    """Sums and means of per-month metrics, as one row.

    ``month_of_year`` pools each calendar month across years; ``year_month``
    keeps years apart. total_customers adds per-month distinct counts, so a
    customer counts once per month; the two averages are unweighted means of
    the per-month figures. Transaction ids are unique in loaded transactions,
    so a row count is the distinct transaction count.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    keys = ["month"] if grain == "month_of_year" else ["year", "month"]
    per_month = dated(tx).groupBy(*keys).agg(
        F.count("transaction_id").alias("txn"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum("total_amount").alias("revenue"),
        money_sum("profit").alias("profit"),
        mean_money("total_amount").alias("avg_value"),
        margin_on_total().alias("margin"),
    )
    return per_month.agg(
        F.sum("txn").cast("long").alias("total_txn"),
        F.sum("customers").cast("long").alias("total_customers"),
        money(F.sum("revenue")).alias("total_revenue"),
        money(F.sum("profit")).alias("total_profit"),
        mean_of("avg_value", 4, "decimal(18,4)").alias("avg_txn_value"),
        mean_of("margin", 4, "decimal(18,4)").alias("avg_margin"),
    )


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """(year, month, revenue) for every month with dated sales, revenue rounded."""
    return dated(tx).groupBy("year", "month").agg(money_sum("total_amount").alias("revenue"))


def yoy_growth(tx: DataFrame, months: int = 12) -> DataFrame:
    """Monthly revenue against the same calendar month a year earlier.

    A calendar match (year - 1, same month), so a missing month never shifts
    the comparison. Months without a previous-year month drop out; the
    latest ``months`` remain, newest first.
    """
    cur = monthly_revenue(tx).alias("cur")
    prev = monthly_revenue(tx).alias("prev")
    paired = cur.join(
        prev, (F.col("cur.month") == F.col("prev.month")) & (F.col("cur.year") - 1 == F.col("prev.year")))
    change = F.col("cur.revenue") - F.col("prev.revenue")
    return paired.select(
        F.col("cur.year").alias("_y"), F.col("cur.month").alias("_m"),
        year_month("cur.year", "cur.month").alias("year_month"),
        F.col("cur.revenue").alias("current_revenue"),
        F.col("prev.revenue").alias("prev_year_revenue"),
        pct(change, F.col("prev.revenue")).alias("yoy_growth_pct"),
        change.cast(MONEY).alias("revenue_change"),
    ).orderBy(F.desc("_y"), F.desc("_m")).limit(months).drop("_y", "_m")


def top_products(tx: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` known products by revenue, ranked from 1.

    ``products`` is the product master with one row per id. Sales aggregate
    per product before the join, so the join sees one row per product.
    units_sold counts transactions, not quantity.
    """
    per_product = tx.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count("transaction_id").alias("units_sold"),
        F.sum("total_amount").alias("_revenue"),
        money_sum("profit").alias("total_profit"),
        mean_of("profit_margin").alias("avg_margin_pct"),
    )
    known = per_product.join(products.select("product_id", "product_name", "category", "brand"),
                             "product_id")
    top = known.orderBy(F.desc("_revenue"), F.asc("product_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("_revenue"), F.asc("product_id")))
    return top.select(
        "product_id", "product_name", "category", "brand", "units_sold",
        money("_revenue").alias("total_revenue"), "total_profit", "avg_margin_pct",
        rank.alias("revenue_rank"),
    ).orderBy("revenue_rank")


def _share_of_total(amount: str, places: int, dtype: str):
    """A group's amount × 100 over the sum across all groups (a window on aggregates)."""
    return money(ratio(F.col(amount) * hundred(),
                       F.sum(amount).over(Window.partitionBy())), places, dtype)


def category_performance(fact: DataFrame) -> DataFrame:
    """Per category: transactions, revenue, profit, revenue share and mean row margin."""
    per_cat = fact.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        wide_sum("total_amount").alias("_total"),
        money_sum("total_amount").alias("revenue"),
        money_sum("profit").alias("profit"),
        mean_of("profit_margin").alias("avg_margin_pct"),
    )
    return per_cat.select(
        "category", "total_transactions", "revenue", "profit",
        _share_of_total("_total", 2, MONEY).alias("revenue_share_pct"),
        "avg_margin_pct",
    ).orderBy(F.desc("revenue"), F.asc("category"))


def regional_performance(fact: DataFrame) -> DataFrame:
    """Per store region: active stores, transactions, revenue, profit, average and margin."""
    return fact.groupBy("region").agg(
        F.count_distinct("store_id").alias("num_stores"),
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        mean_money("total_amount").alias("avg_transaction_value"),
        margin_on_total().alias("profit_margin_pct"),
    ).orderBy(F.desc("total_revenue"), F.asc("region"))


def seasonality(tx: DataFrame) -> DataFrame:
    """Per calendar month: mean yearly revenue and truncated mean transaction count."""
    per_year = dated(tx).groupBy("year", "month").agg(
        F.sum("total_amount").alias("_revenue"), F.count(F.lit(1)).alias("_txn"))
    return per_year.groupBy("month").agg(
        mean_of("_revenue").alias("avg_monthly_revenue"),
        F.sum("_txn").alias("_sum"), F.count(F.lit(1)).alias("_years"),
    ).select(
        "month", month_name("month").alias("month_name"), "avg_monthly_revenue",
        F.expr("_sum div _years").cast("long").alias("avg_monthly_transactions"),
    ).orderBy("month")


# Reference SQL (DuckDB) for tests, over the loaded tables of
# ``transform.LOADED_TABLES_SQL``; money is exact through integer cents.

def _reference_sql():
    from shelfwise.functions.money import mean_sql, pct_sql
    from shelfwise.operators.transform import LOADED_TABLES_SQL as W

    margin = pct_sql("sum((profit * 100)::HUGEINT)", "sum((total_amount * 100)::HUGEINT)")
    overall = W + f"""
, m AS (SELECT month, count(transaction_id) AS txn, count(DISTINCT customer_id) AS customers,
        round(sum(total_amount), 2) AS revenue, round(sum(profit), 2) AS profit,
        {mean_sql("total_amount")} AS avg_value, {margin} AS margin
        FROM tx WHERE transaction_date IS NOT NULL GROUP BY month)
SELECT sum(txn)::BIGINT AS total_txn, sum(customers)::BIGINT AS total_customers,
       sum(revenue)::DECIMAL(18,2) AS total_revenue, sum(profit)::DECIMAL(18,2) AS total_profit,
       {mean_sql("avg_value", 4)} AS avg_txn_value,
       {mean_sql("margin", 4)} AS avg_margin
FROM m"""
    yoy = W + """
, m AS (SELECT year, month, round(sum(total_amount), 2) AS revenue FROM tx
        WHERE transaction_date IS NOT NULL GROUP BY year, month)
SELECT printf('%04d-%02d', c.year, c.month) AS year_month, c.revenue AS current_revenue,
  p.revenue AS prev_year_revenue,
  """ + pct_sql("((c.revenue - p.revenue) * 100)::HUGEINT", "(p.revenue * 100)::HUGEINT") + """
  AS yoy_growth_pct, (c.revenue - p.revenue)::DECIMAL(18,2) AS revenue_change
FROM m c JOIN m p ON c.month = p.month AND c.year - 1 = p.year
ORDER BY c.year DESC, c.month DESC LIMIT 12"""
    top = W + f"""
SELECT t.product_id, p.product_name, p.category, p.brand, count(DISTINCT t.transaction_id) AS units_sold,
  round(sum(t.total_amount), 2) AS total_revenue, round(sum(t.profit), 2) AS total_profit,
  {mean_sql("t.profit_margin")} AS avg_margin_pct,
  row_number() OVER (ORDER BY sum(t.total_amount) DESC, t.product_id)::INT AS revenue_rank
FROM tx t JOIN prod p ON t.product_id = p.product_id
GROUP BY t.product_id, p.product_name, p.category, p.brand
QUALIFY revenue_rank <= 10 ORDER BY revenue_rank"""
    category = W + f"""
SELECT category, count(*) AS total_transactions, round(sum(total_amount), 2) AS revenue,
  round(sum(profit), 2) AS profit,
  {pct_sql("sum((total_amount * 100)::HUGEINT)", "sum(sum((total_amount * 100)::HUGEINT)) OVER ()")}
    AS revenue_share_pct,
  {mean_sql("profit_margin")} AS avg_margin_pct
FROM fact GROUP BY category ORDER BY revenue DESC, category ASC NULLS FIRST"""
    regional = W + f"""
SELECT region, count(DISTINCT store_id) AS num_stores, count(*) AS total_transactions,
  round(sum(total_amount), 2) AS total_revenue, round(sum(profit), 2) AS total_profit,
  {mean_sql("total_amount")} AS avg_transaction_value, {margin} AS profit_margin_pct
FROM fact GROUP BY region ORDER BY total_revenue DESC, region ASC NULLS FIRST"""
    season = W + f"""
, y AS (SELECT year, month, sum(total_amount) AS revenue, count(*) AS txn FROM tx
        WHERE transaction_date IS NOT NULL GROUP BY year, month)
SELECT month, monthname(make_date(2000, month, 1)) AS month_name,
  {mean_sql("revenue")} AS avg_monthly_revenue, (sum(txn) // count(*))::BIGINT AS avg_monthly_transactions
FROM y GROUP BY month ORDER BY month"""
    return overall, yoy, top, category, regional, season


(OVERALL_PERFORMANCE_SQL, YOY_GROWTH_SQL, TOP_PRODUCTS_SQL, CATEGORY_PERFORMANCE_SQL,
 REGIONAL_PERFORMANCE_SQL, SEASONALITY_SQL) = _reference_sql()
