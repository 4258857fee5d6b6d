"""BI export bundle: the nine extracts as headered CSV datasets under one root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import exports as B
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.csv import read_csv, write_csv


def bundle_extracts(wh: Warehouse) -> dict[str, DataFrame]:
    """The nine extracts by dataset name."""
    return {
        "customers": B.export_customers(wh.customers),
        "products": B.export_products(wh.raw.products),
        "stores": B.export_stores(wh.raw.stores),
        "transactions": B.export_transactions(wh.transactions),
        "monthly_summary": B.monthly_summary(wh.transactions),
        "category_performance": B.subcategory_performance(wh.fact_sales),
        "regional_performance": B.store_performance(wh.fact_sales),
        "kpi_summary": B.kpi_summary(wh.transactions),
        "date_dimension": B.date_dimension(wh.transactions),
    }


# Extracts whose size is bounded by the calendar or the catalogue (months,
# subcategories, stores, six KPIs, dates), written as one sorted file each.
SMALL_EXTRACTS = ("monthly_summary", "category_performance", "regional_performance",
                  "kpi_summary", "date_dimension")


def export_bundle(wh: Warehouse, root: str) -> DataFrame:
    """Write each extract to ``<root>/<name>`` (replacing earlier ones) and return
    (extract_name, row_count), counted by reading the written datasets back.

    The dimension and transaction extracts are written by every task in
    parallel; the small summaries are merged into a single file, keeping
    their sort order.
    """
    spark = wh.raw.purchases.sparkSession
    counts = []
    for name, df in bundle_extracts(wh).items():
        path = f"{root.rstrip('/')}/{name}"
        write_csv(df.coalesce(1) if name in SMALL_EXTRACTS else df, path)
        back = read_csv(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("extract_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _reference_sql() -> str:
    from shelfwise.operators import exports as X

    sources = {
        "customers": X.EXPORT_CUSTOMERS_SQL, "products": X.EXPORT_PRODUCTS_SQL,
        "stores": X.EXPORT_STORES_SQL, "transactions": X.EXPORT_TRANSACTIONS_SQL,
        "monthly_summary": X.MONTHLY_SUMMARY_SQL,
        "category_performance": X.SUBCATEGORY_PERFORMANCE_SQL,
        "regional_performance": X.STORE_PERFORMANCE_SQL, "kpi_summary": X.KPI_SUMMARY_SQL,
        "date_dimension": X.DATE_DIMENSION_SQL,
    }
    parts = [f"SELECT '{name}' AS extract_name, count(*) AS row_count FROM ({sql})"
             for name, sql in sources.items()]
    return "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB) for tests: the row count of each extract.
EXPORT_BUNDLE_SQL = _reference_sql()
