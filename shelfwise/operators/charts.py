"""Data behind the report charts; drawing them is left to the caller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import WEEKDAYS
from shelfwise.functions.money import hundred, mean_money, money, money_sum, ratio, wide_sum
from shelfwise.operators.analytics import GRAINS, dated, year_month


def revenue_trend(tx: DataFrame, grain: str = "year_month") -> DataFrame:
    """Revenue and profit per month in month order; missing months are not filled.

    ``year_month`` labels months yyyy-MM; ``month_of_year`` pools years under 01-12.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    label = year_month() if grain == "year_month" else F.format_string("%02d", F.col("month"))
    return dated(tx).groupBy(label.alias("month")).agg(
        money_sum("total_amount").alias("revenue"),
        money_sum("profit").alias("profit"),
    ).orderBy("month")


def top_categories(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest revenue; null is a category like any other."""
    return fact.groupBy("category").agg(money_sum("total_amount").alias("revenue")).orderBy(
        F.desc("revenue"), F.asc_nulls_first("category")).limit(n)


def region_distribution(fact: DataFrame) -> DataFrame:
    """Revenue, transactions and revenue share (1 place) per store region."""
    per_region = fact.groupBy("region").agg(
        money_sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        wide_sum("total_amount").alias("_total"),
    )
    share = ratio(F.col("_total") * hundred(),
                  F.sum("_total").over(Window.partitionBy()))
    return per_region.select(
        "region", "revenue", "transactions",
        money(share, 1, "decimal(18,1)").alias("revenue_share_pct"),
    ).orderBy(F.desc("revenue"), F.asc("region"))


def revenue_heatmap(tx: DataFrame, years: Sequence[int] = (2022, 2023, 2024)) -> DataFrame:
    """Month-by-year revenue: one row per month, a ``y<year>`` column per year."""
    years = [int(y) for y in years]
    rows = dated(tx).filter(F.col("year").isin(years))
    pivot = rows.groupBy("month").pivot("year", years).agg(money_sum("total_amount"))
    return pivot.select("month", *[F.col(str(y)).alias(f"y{y}") for y in years]).orderBy("month")


def top_product_revenue(tx: DataFrame, products: DataFrame, n: int = 10,
                        width: int = 40) -> DataFrame:
    """The ``n`` known products with the highest revenue, names cut to ``width`` characters.

    ``products`` holds one row per product id; sales aggregate before the join.
    """
    per_product = tx.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        money_sum("total_amount").alias("revenue"))
    known = per_product.join(products.select("product_id", "product_name"), "product_id")
    return known.orderBy(F.desc("revenue"), F.asc("product_id")).limit(n).select(
        "product_id", "product_name", "revenue",
        F.substring("product_name", 1, width).alias("product_short"),
    ).orderBy(F.desc("revenue"), F.asc("product_id"))


def weekday_profile(tx: DataFrame) -> DataFrame:
    """Transactions and mean value per weekday, Monday to Sunday."""
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return dated(tx).groupBy(F.weekday("transaction_date").alias("_wd")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        mean_money("total_amount").alias("avg_transaction_value"),
    ).orderBy("_wd").select(
        F.element_at(names, F.col("_wd") + 1).alias("day_of_week"),
        "transaction_count", "avg_transaction_value")


def payment_mix(tx: DataFrame) -> DataFrame:
    """Transactions, revenue and share of transactions per payment method as stored."""
    per_method = tx.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("total_amount").alias("revenue"),
    )
    share = ratio(F.col("transaction_count").cast("decimal(20,0)") * hundred(),
                  F.sum("transaction_count").over(Window.partitionBy()).cast("decimal(20,0)"))
    return per_method.select(
        "payment_method", "transaction_count", "revenue",
        money(share, 1, "decimal(18,1)").alias("count_share_pct"),
    ).orderBy(F.desc("revenue"), F.asc("payment_method"))


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per RFM segment, largest first."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count")).orderBy(
        F.desc("customer_count"), F.asc("segment"))



# Reference SQL (DuckDB) for tests, over ``transform.LOADED_TABLES_SQL``.

def _reference_sql():
    from shelfwise.functions.money import mean_sql, pct_sql
    from shelfwise.operators.transform import LOADED_TABLES_SQL as W

    trend = W + """
SELECT printf('%04d-%02d', year, month) AS month, round(sum(total_amount), 2) AS revenue,
  round(sum(profit), 2) AS profit
FROM tx WHERE transaction_date IS NOT NULL GROUP BY year, month ORDER BY 1"""
    top_cat = W + """
SELECT category, round(sum(total_amount), 2) AS revenue FROM fact GROUP BY category
ORDER BY revenue DESC, category ASC NULLS FIRST LIMIT 10"""
    region = W + f"""
SELECT region, round(sum(total_amount), 2) AS revenue, count(*) AS transactions,
  {pct_sql("sum((total_amount * 100)::HUGEINT)", "sum(sum((total_amount * 100)::HUGEINT)) OVER ()", 1)}
    AS revenue_share_pct
FROM fact GROUP BY region ORDER BY revenue DESC, region ASC NULLS FIRST"""
    heat = W + """
SELECT month,
  round(sum(total_amount) FILTER (WHERE year = 2022), 2) AS y2022,
  round(sum(total_amount) FILTER (WHERE year = 2023), 2) AS y2023,
  round(sum(total_amount) FILTER (WHERE year = 2024), 2) AS y2024
FROM tx WHERE transaction_date IS NOT NULL AND year IN (2022, 2023, 2024)
GROUP BY month ORDER BY month"""
    top_prod = W + """
SELECT t.product_id, p.product_name, round(sum(t.total_amount), 2) AS revenue,
  substring(p.product_name, 1, 40) AS product_short
FROM tx t JOIN prod p ON t.product_id = p.product_id
GROUP BY t.product_id, p.product_name ORDER BY revenue DESC, t.product_id LIMIT 10"""
    weekday = W + f"""
SELECT dayname(transaction_date) AS day_of_week, count(*) AS transaction_count,
  {mean_sql("total_amount")} AS avg_transaction_value
FROM tx WHERE transaction_date IS NOT NULL
GROUP BY dayname(transaction_date), isodow(transaction_date) ORDER BY isodow(transaction_date)"""
    payment = W + f"""
SELECT payment_method, count(*) AS transaction_count, round(sum(total_amount), 2) AS revenue,
  {pct_sql("count(*) * 100", "sum(count(*)) OVER () * 100", 1)} AS count_share_pct
FROM tx GROUP BY payment_method ORDER BY revenue DESC, payment_method ASC NULLS FIRST"""
    return trend, top_cat, region, heat, top_prod, weekday, payment


(REVENUE_TREND_SQL, TOP_CATEGORIES_SQL, REGION_DISTRIBUTION_SQL, REVENUE_HEATMAP_SQL,
 TOP_PRODUCT_REVENUE_SQL, WEEKDAY_PROFILE_SQL, PAYMENT_MIX_SQL) = _reference_sql()
