"""Dashboard measures: BI measures under any grouping, top lists, tiers and KPI cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.money import (
    hundred, margin_on_net, mean_money, money, money_sum, pct, ratio, wide_sum,
)
from shelfwise.operators.analytics import dated
from shelfwise.operators.transform import dimension

KPI_VALUE = "decimal(20,2)"


def measure_columns():
    """Revenue, profit, margin on net (0 when net is 0), mean value and count."""
    return [
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        margin_on_net().alias("profit_margin_pct"),
        mean_money("total_amount").alias("avg_transaction_value"),
        F.count(F.lit(1)).alias("transaction_count"),
    ]


def sales_measures(fact: DataFrame, by: Sequence[str] = ("year", "region")) -> DataFrame:
    """The standard measures per distinct combination of ``by``; empty ``by`` gives one row."""
    by = list(by)
    if not by:
        return fact.agg(*measure_columns())
    return fact.groupBy(*by).agg(*measure_columns()).orderBy(*[F.asc(c) for c in by])


def top_brands(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` brands with the highest revenue; null brand competes like any other."""
    return fact.groupBy("brand").agg(
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("transaction_count"),
    ).orderBy(F.desc("total_revenue"), F.asc_nulls_first("brand")).limit(n)


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` loaded customers with the highest lifetime value."""
    return customers.orderBy(F.desc("lifetime_value"), F.asc("customer_id")).limit(n).select(
        "customer_id", "customer_name", "customer_segment", "total_purchases", "lifetime_value")


def sales_by_geography(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Measures per store (region, state, city); null or unknown stores form one group."""
    geo = dimension(stores, "store_id", ["region", "state", "city"])
    return tx.join(geo, "store_id", "left").groupBy("region", "state", "city").agg(
        *measure_columns()).orderBy("region", "state", "city")


def tier_breakdown(customers: DataFrame) -> DataFrame:
    """Customers, buyers and lifetime value per stored loyalty tier."""
    return customers.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("total_purchases") > 0).alias("buying_customers"),
        money_sum("lifetime_value").alias("total_lifetime_value"),
        mean_money("lifetime_value").alias("avg_lifetime_value"),
    ).orderBy(F.desc("total_lifetime_value"), F.asc("customer_segment"))


KPI_CARDS = ["Total Revenue", "Total Profit", "Transactions", "Avg Order Value", "Customers",
             "Profit Margin"]


def kpi_yoy(tx: DataFrame, year: int | None = None) -> DataFrame:
    """Six KPI cards for one year (default the latest with sales) against the year before.

    Yearly figures come from one aggregation; the chosen year and its
    predecessor are then picked from that small table.
    """
    yearly = dated(tx).groupBy("year").agg(
        money(F.sum("total_amount"), 2, KPI_VALUE).alias("Total Revenue"),
        money(F.sum("profit"), 2, KPI_VALUE).alias("Total Profit"),
        F.count(F.lit(1)).cast(KPI_VALUE).alias("Transactions"),
        mean_money("total_amount", 2, KPI_VALUE).alias("Avg Order Value"),
        F.count_distinct("customer_id").cast(KPI_VALUE).alias("Customers"),
        pct(wide_sum("profit"), wide_sum("total_amount"), 2, KPI_VALUE).alias("Profit Margin"),
    )
    target = F.lit(year) if year is not None else F.max("year").over(Window.partitionBy())
    yearly = yearly.withColumn("_target", target)
    long = yearly.unpivot(["year", "_target"], KPI_CARDS, "kpi_name", "value")
    cur = long.filter(F.col("year") == F.col("_target")).select(
        "kpi_name", F.col("value").alias("current_value"))
    prev = long.filter(F.col("year") == F.col("_target") - 1).select(
        "kpi_name", F.col("value").alias("previous_value"))
    order = F.create_map(*[x for i, k in enumerate(KPI_CARDS) for x in (F.lit(k), F.lit(i))])
    cards = yearly.sparkSession.createDataFrame([(k,) for k in KPI_CARDS], "kpi_name string")
    change = ratio((F.col("current_value") - F.col("previous_value")) * hundred(),
                   F.col("previous_value"))
    return (
        cards.join(cur, "kpi_name", "left").join(prev, "kpi_name", "left")
        .select("kpi_name", "current_value", "previous_value",
                money(change, 1, "decimal(18,1)").alias("change_pct"))
        .orderBy(order[F.col("kpi_name")])
    )



# Reference SQL (DuckDB) for tests, over ``transform.LOADED_TABLES_SQL``.

def _reference_sql():
    from shelfwise.functions.money import mean_sql, pct_sql
    from shelfwise.operators.transform import LOADED_TABLES_SQL as W

    on_net = ("coalesce(" + pct_sql("sum((profit * 100)::HUGEINT)", "sum((net_amount * 100)::HUGEINT)")
              + ", 0)::DECIMAL(18,2)")
    measures = f"""round(sum(total_amount), 2) AS total_revenue, round(sum(profit), 2) AS total_profit,
  {on_net} AS profit_margin_pct, {mean_sql("total_amount")} AS avg_transaction_value,
  count(*) AS transaction_count"""
    sales = W + f"SELECT year, region, {measures} FROM fact GROUP BY year, region ORDER BY year NULLS FIRST, region NULLS FIRST"
    brands = W + """
SELECT brand, round(sum(total_amount), 2) AS total_revenue, round(sum(profit), 2) AS total_profit,
  count(*) AS transaction_count FROM fact GROUP BY brand
ORDER BY total_revenue DESC, brand ASC NULLS FIRST LIMIT 10"""
    customers = W + """
SELECT customer_id, customer_name, customer_segment, total_purchases, lifetime_value FROM cust
ORDER BY lifetime_value DESC, customer_id LIMIT 10"""
    geo = W + f"""
SELECT s.region, s.state, s.city, {measures}
FROM tx t LEFT JOIN shop s ON t.store_id = s.store_id
GROUP BY s.region, s.state, s.city ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST"""
    tiers = W + f"""
SELECT customer_segment, count(*) AS customer_count, count(*) FILTER (WHERE total_purchases > 0)
  AS buying_customers, round(sum(lifetime_value), 2) AS total_lifetime_value,
  {mean_sql("lifetime_value")} AS avg_lifetime_value
FROM cust GROUP BY customer_segment ORDER BY total_lifetime_value DESC, customer_segment ASC NULLS FIRST"""
    kpi = W + f"""
, y AS (SELECT year, round(sum(total_amount), 2)::DECIMAL(20,2) AS a, round(sum(profit), 2)::DECIMAL(20,2) AS b,
        count(*)::DECIMAL(20,2) AS c, {mean_sql("total_amount")}::DECIMAL(20,2) AS d,
        count(DISTINCT customer_id)::DECIMAL(20,2) AS e,
        {pct_sql("sum((profit * 100)::HUGEINT)", "sum((total_amount * 100)::HUGEINT)")}::DECIMAL(20,2) AS f
        FROM tx WHERE transaction_date IS NOT NULL GROUP BY year),
l AS (SELECT year, 'Total Revenue' AS kpi_name, 0 AS o, a AS v FROM y
      UNION ALL SELECT year, 'Total Profit', 1, b FROM y UNION ALL SELECT year, 'Transactions', 2, c FROM y
      UNION ALL SELECT year, 'Avg Order Value', 3, d FROM y UNION ALL SELECT year, 'Customers', 4, e FROM y
      UNION ALL SELECT year, 'Profit Margin', 5, f FROM y),
t AS (SELECT max(year) AS target FROM y)
SELECT c.kpi_name, c.v AS current_value, p.v AS previous_value,
  {pct_sql("((c.v - p.v) * 100)::HUGEINT", "(p.v * 100)::HUGEINT", 1)} AS change_pct
FROM l c JOIN t ON c.year = t.target LEFT JOIN l p ON p.kpi_name = c.kpi_name AND p.year = t.target - 1
ORDER BY c.o"""
    return sales, brands, customers, geo, tiers, kpi


(SALES_MEASURES_SQL, TOP_BRANDS_SQL, TOP_CUSTOMERS_SQL, SALES_BY_GEOGRAPHY_SQL,
 TIER_BREAKDOWN_SQL, KPI_YOY_SQL) = _reference_sql()
