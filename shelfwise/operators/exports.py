"""BI extracts: dimension and fact projections and the summary tables.

Projections are scan-to-write with no shuffle. Summaries aggregate with
map-side combining, then sort their few result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import calendar_columns, month_name
from shelfwise.functions.money import margin_on_total, mean_money, mean_of, money, money_sum
from shelfwise.operators.analytics import dated, year_month
from shelfwise.operators.transform import dimension

TRANSACTION_EXPORT_COLUMNS = [
    "transaction_id", "transaction_date", "year", "month", "quarter", "day_of_week",
    "customer_id", "product_id", "store_id", "quantity", "unit_price", "gross_amount",
    "discount_percentage", "discount_amount", "net_amount", "tax_amount", "total_amount",
    "profit", "profit_margin", "payment_method",
]


def export_customers(customers: DataFrame) -> DataFrame:
    """Seven descriptive columns of the loaded customers table."""
    return customers.select("customer_id", "customer_name", "email", "city", "state",
                            "customer_segment", "registration_date")


def export_products(products: DataFrame) -> DataFrame:
    """Product dimension: first row per product id, with prices and cost."""
    return dimension(products, "product_id").select(
        "product_id", "product_name", "category", "subcategory", "brand", "unit_price",
        "cost_price")


def export_stores(stores: DataFrame) -> DataFrame:
    """Store dimension: first row per store id."""
    return dimension(stores, "store_id").select(
        "store_id", "store_name", "region", "city", "state", "store_size_sqft", "manager")


def export_transactions(tx: DataFrame) -> DataFrame:
    """Twenty columns of the loaded transactions, calendar after the date, payment last."""
    return tx.select(*TRANSACTION_EXPORT_COLUMNS)


def monthly_summary(tx: DataFrame) -> DataFrame:
    """Per (year, month) with dated sales: counts, revenue, profit, average and margin."""
    return dated(tx).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        mean_money("total_amount").alias("avg_transaction_value"),
        margin_on_total().alias("profit_margin_pct"),
    ).select(
        year_month().alias("year_month"), "year", "month",
        F.expr("(month - 1) div 3 + 1").cast("int").alias("quarter"),
        "total_transactions", "unique_customers", "total_revenue", "total_profit",
        "avg_transaction_value", "profit_margin_pct",
    ).orderBy("year_month")


def subcategory_performance(fact: DataFrame) -> DataFrame:
    """Per (category, subcategory): transactions, units, revenue, profit, mean row margin."""
    return fact.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        mean_of("profit_margin").alias("avg_profit_margin"),
    ).orderBy(F.desc("total_revenue"), F.asc("category"), F.asc("subcategory"))


def store_performance(fact: DataFrame) -> DataFrame:
    """Per (region, store): transactions, revenue, profit and mean transaction value."""
    return fact.groupBy("region", "store_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
        mean_money("total_amount").alias("avg_transaction_value"),
    ).orderBy(F.desc("total_revenue"), F.asc("store_id"))


KPI_VALUE = "decimal(20,2)"


def kpi_summary(tx: DataFrame) -> DataFrame:
    """Six headline KPIs as (kpi_name, kpi_value, kpi_type) rows, from one scan."""
    one = tx.agg(
        money(F.sum("total_amount"), 2, KPI_VALUE).alias("Total Revenue"),
        money(F.sum("profit"), 2, KPI_VALUE).alias("Total Profit"),
        mean_money("total_amount", 2, KPI_VALUE).alias("Average Transaction Value"),
        F.count(F.lit(1)).cast(KPI_VALUE).alias("Total Transactions"),
        F.count_distinct("customer_id").cast(KPI_VALUE).alias("Unique Customers"),
        mean_of("profit_margin", 2, KPI_VALUE).alias("Average Profit Margin"),
    )
    kinds = {
        "Total Revenue": "Currency", "Total Profit": "Currency",
        "Average Transaction Value": "Currency", "Total Transactions": "Count",
        "Unique Customers": "Count", "Average Profit Margin": "Percentage",
    }
    long = one.unpivot([], list(kinds), "kpi_name", "kpi_value")
    kind = F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv])
    return long.select("kpi_name", "kpi_value", kind[F.col("kpi_name")].alias("kpi_type"))


def date_dimension(tx: DataFrame) -> DataFrame:
    """One row per date with at least one sale, with calendar attributes, by date."""
    days = dated(tx).select(F.col("transaction_date").alias("date")).distinct()
    cal = calendar_columns("date")
    return days.select(
        "date", cal["year"].alias("year"), cal["quarter"].alias("quarter"),
        cal["month"].alias("month"), month_name(F.month("date")).alias("month_name"),
        cal["day_of_week"].alias("day_of_week"), cal["week_of_year"].alias("week_of_year"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter_name"),
        F.when(F.weekday("date") >= 5, "Weekend").otherwise("Weekday").alias("day_type"),
    ).orderBy("date")


# Reference SQL (DuckDB) for tests, over ``transform.LOADED_TABLES_SQL``.

def _reference_sql():
    from shelfwise.functions.money import mean_sql, pct_sql
    from shelfwise.operators.transform import LOADED_TABLES_SQL as W

    margin = pct_sql("sum((profit * 100)::HUGEINT)", "sum((total_amount * 100)::HUGEINT)")
    customers = W + """
SELECT customer_id, customer_name, email, city, state, customer_segment, registration_date FROM cust"""
    products = W + """
SELECT product_id, product_name, category, subcategory, brand, unit_price, cost_price FROM prod"""
    stores = W + """
SELECT store_id, store_name, region, city, state, store_size_sqft, manager FROM shop"""
    transactions = W + "SELECT " + ", ".join(TRANSACTION_EXPORT_COLUMNS) + " FROM tx"
    monthly = W + f"""
SELECT printf('%04d-%02d', year, month) AS year_month, year, month,
  ((month - 1) // 3 + 1)::INT AS quarter, count(*) AS total_transactions,
  count(DISTINCT customer_id) AS unique_customers, round(sum(total_amount), 2) AS total_revenue,
  round(sum(profit), 2) AS total_profit, {mean_sql("total_amount")} AS avg_transaction_value,
  {margin} AS profit_margin_pct
FROM tx WHERE transaction_date IS NOT NULL GROUP BY year, month ORDER BY 1"""
    subcategory = W + f"""
SELECT category, subcategory, count(*) AS total_transactions, sum(quantity)::BIGINT AS total_units_sold,
  round(sum(total_amount), 2) AS total_revenue, round(sum(profit), 2) AS total_profit,
  {mean_sql("profit_margin")} AS avg_profit_margin
FROM fact GROUP BY category, subcategory
ORDER BY total_revenue DESC, category ASC NULLS FIRST, subcategory ASC NULLS FIRST"""
    store = W + f"""
SELECT region, store_id, count(*) AS total_transactions, round(sum(total_amount), 2) AS total_revenue,
  round(sum(profit), 2) AS total_profit, {mean_sql("total_amount")} AS avg_transaction_value
FROM fact GROUP BY region, store_id ORDER BY total_revenue DESC, store_id ASC NULLS FIRST"""
    kpi = W + f"""
, k AS (SELECT round(sum(total_amount), 2)::DECIMAL(20,2) AS a, round(sum(profit), 2)::DECIMAL(20,2) AS b,
        {mean_sql("total_amount")}::DECIMAL(20,2) AS c, count(*)::DECIMAL(20,2) AS d,
        count(DISTINCT customer_id)::DECIMAL(20,2) AS e, {mean_sql("profit_margin")}::DECIMAL(20,2) AS f
        FROM tx)
SELECT 'Total Revenue' AS kpi_name, a AS kpi_value, 'Currency' AS kpi_type FROM k
UNION ALL SELECT 'Total Profit', b, 'Currency' FROM k
UNION ALL SELECT 'Average Transaction Value', c, 'Currency' FROM k
UNION ALL SELECT 'Total Transactions', d, 'Count' FROM k
UNION ALL SELECT 'Unique Customers', e, 'Count' FROM k
UNION ALL SELECT 'Average Profit Margin', f, 'Percentage' FROM k"""
    dates = W + """
SELECT DISTINCT transaction_date AS date, year(transaction_date)::INT AS year,
  quarter(transaction_date)::INT AS quarter, month(transaction_date)::INT AS month,
  monthname(transaction_date) AS month_name, dayname(transaction_date) AS day_of_week,
  weekofyear(transaction_date)::INT AS week_of_year, 'Q' || quarter(transaction_date) AS quarter_name,
  CASE WHEN isodow(transaction_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM tx WHERE transaction_date IS NOT NULL ORDER BY date"""
    return customers, products, stores, transactions, monthly, subcategory, store, kpi, dates


(EXPORT_CUSTOMERS_SQL, EXPORT_PRODUCTS_SQL, EXPORT_STORES_SQL, EXPORT_TRANSACTIONS_SQL,
 MONTHLY_SUMMARY_SQL, SUBCATEGORY_PERFORMANCE_SQL, STORE_PERFORMANCE_SQL, KPI_SUMMARY_SQL,
 DATE_DIMENSION_SQL) = _reference_sql()
