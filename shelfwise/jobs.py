"""Ready-to-run jobs: each takes a session and the folder holding the raw
tables (``purchases``, ``customers``, ``products``, ``stores`` as Parquet)
and returns the result DataFrame with default parameters.

These are the entry points a scheduler calls; the operators they compose
live in ``shelfwise.operators`` and take DataFrames, for callers who load
their tables another way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import affinity, cohorts, planning, reach, refunds
from shelfwise.operators import analytics as A
from shelfwise.operators import charts as C
from shelfwise.operators import exports as B
from shelfwise.operators import measures as M
from shelfwise.operators import quality as Q
from shelfwise.operators import rfm as R
from shelfwise.operators import transform as T
from shelfwise.plans.checkpoints import checkpoint_root, scratch_folder, write_intermediate
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.csv import read_csv, write_csv
from shelfwise.sources.published import current_folder, publish
from shelfwise.sources.raw import load_raw, strip_order


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.open(spark, folder)


# Cleaning and enrichment

def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded transactions: first row per id, dates parsed, calendar, cost and profit."""
    return _wh(spark, folder).transactions


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: each loaded transaction with customer, product and store attributes."""
    return _wh(spark, folder).fact_sales


def deduplicate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Raw purchases with one row per transaction id, the first received."""
    return strip_order(T.deduplicate_purchases(load_raw(spark, folder).purchases))


def lookup_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase line with its product's current list price."""
    raw = load_raw(spark, folder)
    return T.lookup_price(raw.purchases, raw.products)


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's amounts recomputed exactly with 8% tax, and whether they match."""
    return T.price_lines(load_raw(spark, folder).purchases)


def add_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase row with parsed date, timestamp and calendar columns."""
    return T.add_calendar(load_raw(spark, folder).purchases)


def add_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Cost, profit and margin on net per loaded transaction."""
    raw = load_raw(spark, folder)
    return T.add_profit(raw.purchases, raw.products)


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchasing customer: purchases, lifetime value, first and last date, tenure."""
    return T.customer_lifetime(_wh(spark, folder).transactions)


def enrich_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded customers: every master customer with zero-filled lifetime columns."""
    return _wh(spark, folder).customers


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension: one row per date with a sale."""
    return B.date_dimension(_wh(spark, folder).transactions)


# Report analytics

def overall_performance(spark: SparkSession, folder: str) -> DataFrame:
    """One row of sums and means over per-month performance figures."""
    return A.overall_performance(_wh(spark, folder).transactions)


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Latest twelve months of revenue against the same month a year earlier."""
    return A.yoy_growth(_wh(spark, folder).transactions)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten known products with the highest revenue, ranked."""
    wh = _wh(spark, folder)
    return A.top_products(wh.transactions, wh.products)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: transactions, revenue, profit, revenue share, mean margin."""
    return A.category_performance(_wh(spark, folder).fact_sales)


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per store region: active stores, transactions, revenue, profit, margin."""
    return A.regional_performance(_wh(spark, folder).fact_sales)


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: mean yearly revenue and transactions."""
    return A.seasonality(_wh(spark, folder).transactions)


# RFM

def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: recency (from first purchase), frequency, monetary value."""
    return R.rfm_metrics(_wh(spark, folder).transactions)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exact RFM quintile scores over all customers."""
    return R.rfm_scores(R.rfm_metrics(_wh(spark, folder).transactions))


def _segments(spark: SparkSession, folder: str, recency: str = "first") -> DataFrame:
    tx = _wh(spark, folder).transactions
    return R.rfm_segments(R.rfm_scores(R.rfm_metrics(tx, recency=recency)))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's RFM segment from its three scores."""
    return _segments(spark, folder).select("customer_id", "r_score", "f_score", "m_score",
                                           "segment")


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per RFM segment: customers, mean and total value."""
    return R.rfm_summary(_segments(spark, folder))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per RFM segment, for the segment chart."""
    return C.segment_counts(_segments(spark, folder))


def rfm_segments_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Textbook RFM segments with recency from the last purchase."""
    return _segments(spark, folder, "last").select(
        "customer_id", "recency_days", "r_score", "f_score", "m_score", "segment")


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded customers with tier, lifetime figures and RFM segment."""
    wh = _wh(spark, folder)
    lifetime = write_intermediate(T.customer_lifetime(wh.transactions, known_only=False), "lifetime")
    return R.customer_profile(T.add_lifetime(wh.raw.customers, lifetime),
                              R.rfm_segments(R.rfm_scores(R.metrics_of_lifetime(lifetime))))


# Chart data

def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and profit series."""
    return C.revenue_trend(_wh(spark, folder).transactions)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Ten categories with the highest revenue."""
    return C.top_categories(_wh(spark, folder).fact_sales)


def region_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, transactions and revenue share per region."""
    return C.region_distribution(_wh(spark, folder).fact_sales)


def revenue_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-year revenue matrix."""
    return C.revenue_heatmap(_wh(spark, folder).transactions)


def top_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products with the highest revenue, names cut for labels."""
    wh = _wh(spark, folder)
    return C.top_product_revenue(wh.transactions, wh.products)


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and mean value per weekday, Monday first."""
    return C.weekday_profile(_wh(spark, folder).transactions)


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, revenue and count share per payment method."""
    return C.payment_mix(_wh(spark, folder).transactions)


# Jobs that write keep their result under ``out``, by default a folder of their own under the session's
# checkpoint folder (shared storage). A new run replaces the one before as the current result.

def result_folder(spark: SparkSession, name: str, out: str | None = None) -> str:
    """The folder that holds a job's current result."""
    return out or f"{checkpoint_root(spark).rstrip('/')}/shelfwise-results/{name}"


def _publish(spark: SparkSession, name: str, out: str | None, write: Callable[[str], object]) -> str:
    """Write a job's result and make it the current one; returns where it lies."""
    folder = result_folder(spark, name, out)
    publish(spark, folder, write)
    return current_folder(spark, folder)


# BI extracts: each is written as headered CSV and returned from there.

def _extract(df: DataFrame, name: str, out: str | None, one_file: bool = False) -> DataFrame:
    """Write an extract; the small summaries go to one file, which keeps their order."""
    path = _publish(df.sparkSession, name, out, lambda path: write_csv(df.coalesce(1) if one_file else df, path))
    return read_csv(df.sparkSession, path, df.schema)


def export_customers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """BI extract of the customer dimension."""
    return _extract(B.export_customers(_wh(spark, folder).customers), "export_customers", out)


def export_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """BI extract of the product dimension."""
    return _extract(B.export_products(load_raw(spark, folder).products), "export_products", out)


def export_stores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """BI extract of the store dimension."""
    return _extract(B.export_stores(load_raw(spark, folder).stores), "export_stores", out)


def export_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """BI extract of the transactions with calendar and profit."""
    return _extract(B.export_transactions(_wh(spark, folder).transactions), "export_transactions", out)


def monthly_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per month of sales: counts, revenue, profit, mean value, margin."""
    return _extract(B.monthly_summary(_wh(spark, folder).transactions), "monthly_summary", out, one_file=True)


def subcategory_performance(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per category and subcategory: transactions, units, revenue, profit."""
    return _extract(B.subcategory_performance(_wh(spark, folder).fact_sales), "subcategory_performance", out, one_file=True)


def store_performance(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per region and store: transactions, revenue, profit, mean value."""
    return _extract(B.store_performance(_wh(spark, folder).fact_sales), "store_performance", out, one_file=True)


def kpi_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Six headline KPIs as name, value and type rows."""
    return _extract(B.kpi_summary(_wh(spark, folder).transactions), "kpi_summary", out, one_file=True)


# Dashboard measures

def sales_measures(spark: SparkSession, folder: str) -> DataFrame:
    """BI measures per year and region."""
    return M.sales_measures(_wh(spark, folder).fact_sales)


def top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Ten brands with the highest revenue."""
    return M.top_brands(_wh(spark, folder).fact_sales)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten loaded customers with the highest lifetime value."""
    return M.top_customers(_wh(spark, folder).customers)


def sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """BI measures per store region, state and city."""
    wh = _wh(spark, folder)
    return M.sales_by_geography(wh.transactions, wh.raw.stores)


def tier_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and lifetime value per loyalty tier."""
    return M.tier_breakdown(_wh(spark, folder).customers)


def kpi_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Six KPI cards for the latest year against the year before."""
    return M.kpi_yoy(_wh(spark, folder).transactions)


# Data quality

def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Null cells per raw table."""
    return Q.missing_values(load_raw(spark, folder).as_dict())


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows before and after keeping one per id."""
    return Q.duplicate_count(load_raw(spark, folder).purchases)


def negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated purchases with a negative total, for review."""
    return Q.negative_amounts(load_raw(spark, folder).purchases)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw date value with its parsed date (bad values become null)."""
    return Q.parse_dates(load_raw(spark, folder).as_dict(), strict=False)


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose customer, product or store is unknown, per reference."""
    raw = load_raw(spark, folder)
    return Q.referential_integrity(raw.purchases, raw.as_dict())


def invalid_references(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction rows whose customer, product or store is unknown, per reference."""
    raw = load_raw(spark, folder)
    return Q.invalid_references(raw.purchases, raw.as_dict())


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five warehouse tables."""
    return Q.table_counts(_wh(spark, folder).tables())


def transaction_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the loaded transactions."""
    return Q.transaction_profile(_wh(spark, folder).transactions)


def relationship_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated dimension keys and orphan facts for the four star-schema links."""
    wh = _wh(spark, folder)
    return Q.relationship_check(wh.transactions, wh.raw.as_dict())


def raw_ingest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen data-quality counts over the raw tables."""
    return Q.raw_ingest_check(load_raw(spark, folder).as_dict())


# Jobs that write tables; the returned DataFrame reads what was written.

def build_warehouse(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole ETL; returns the written tables' row counts."""
    from shelfwise.plans.etl import build_warehouse as build

    return build(load_raw(spark, folder), result_folder(spark, "warehouse", out), strict=False).counts


def export_bundle(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Nine BI extracts written as CSV; returns their written row counts."""
    from shelfwise.plans.bundle import export_bundle as bundle

    wh, counts = _wh(spark, folder).materialized(("transactions",)), []
    _publish(spark, "bundle", out, lambda path: counts.append(bundle(wh, path)))
    return counts[0]


def clustered_fact_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sales fact written by year and date, read back."""
    from shelfwise.sources.warehouse import write_clustered

    path = _publish(spark, "fact", out, lambda path: write_clustered(_wh(spark, folder).fact_sales, path))
    return spark.read.parquet(path).select(
        "transaction_date", "year", "category", "region", "customer_id", "product_id",
        "store_id", "total_amount", "profit")


def csv_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each raw table written as CSV and read back, with rows compared."""
    from shelfwise.sources.csv import round_trip

    raw = load_raw(spark, folder)
    tables = {t: strip_order(df) for t, df in
              [("customers", raw.customers), ("products", raw.products),
               ("stores", raw.stores), ("purchases", raw.purchases)]}
    compared = []
    _publish(spark, "csv", out, lambda path: compared.append(round_trip(tables, path)))
    return compared[0]


def analytics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-section text report as lines."""
    from shelfwise.plans.report import analytics_report as report

    return report(_wh(spark, folder).materialized())


def chart_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The eight charts' data points."""
    from shelfwise.plans.report import chart_datasets as charts

    return charts(_wh(spark, folder).materialized())


def quarantine_purchases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The feed split into accepted and rejected rows, both written; returns the rejected ones' faults."""
    from shelfwise.plans.quarantine import FAULTS, read_rejected
    from shelfwise.plans.quarantine import quarantine_purchases as split

    raw, root = load_raw(spark, folder), result_folder(spark, "quarantine", out)
    split(raw.purchases, raw.as_dict(), root)
    return read_rejected(spark, root).select("transaction_id", *FAULTS)


def dimension_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every version of each customer, product and store, written as history tables; returns what changed."""
    from shelfwise.plans.history import write_history

    return write_history(load_raw(spark, folder).as_dict(), result_folder(spark, "history", out))


def pseudonymised_extracts(spark: SparkSession, folder: str, out: str | None = None, secret: str | None = None,
                           k: int = 10) -> DataFrame:
    """Customers and transactions without personal data, both written; returns sales by state and segment.

    Without a ``secret`` each run takes a fresh one, so that its keys match those of no other run.
    """
    from secrets import token_hex

    from shelfwise.plans.pseudonyms import group_sales, read_pseudonymised, write_pseudonymised

    raw, root = load_raw(spark, folder), result_folder(spark, "pseudonymised", out)
    write_pseudonymised(T.load_customers(raw.customers), T.clean_transactions(raw.purchases, raw.products), root,
                        secret or token_hex(32), k)
    return group_sales(*read_pseudonymised(spark, root))


# Customers, products and stores over time

def _bought(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return write_intermediate(affinity.buyers(wh.transactions, wh.raw.products), "buyers")


def related_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others whose buyers overlap most with its own."""
    return affinity.related_products(_bought(spark, folder))


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For each customer, five products to offer next to what they have."""
    return affinity.customer_recommendations(_bought(spark, folder))


def refund_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each refund against the units the customer still held."""
    return refunds.refund_check(_wh(spark, folder).transactions)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of new customers and how many buy again in each later month."""
    return cohorts.cohort_retention(_wh(spark, folder).transactions)


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Days that each product's stock lasts at its rate of sale in the last 90 days of 2024."""
    wh = _wh(spark, folder)
    return planning.stock_cover(wh.transactions, wh.raw.products)


def basket_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and revenue per weekday and hour."""
    return planning.basket_timing(_wh(spark, folder).transactions)


def unusual_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Store days against the median of the four weeks before."""
    return planning.unusual_store_days(_wh(spark, folder).transactions)


def customer_reach(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct customers per category for every run of months, from a stored daily summary."""
    daily = reach.daily_customers(_wh(spark, folder).fact_sales)
    return reach.customer_reach(spark.read.parquet(_publish(spark, "daily_customers", out, lambda path: daily.write.parquet(path))))


# Approximate, one-pass answers

def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct customers per month and overall."""
    from shelfwise.operators.approx import approx_monthly_customers as run

    return run(_wh(spark, folder).transactions)


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of value per category."""
    from shelfwise.operators.approx import approx_amount_percentiles as run

    return run(_wh(spark, folder).fact_sales)


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores from approximate quintile boundaries."""
    from shelfwise.operators.approx import approx_rfm_scores as run

    return run(write_intermediate(R.rfm_metrics(_wh(spark, folder).transactions), "rfm_metrics"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products sold in the most transactions."""
    from shelfwise.operators.approx import approx_top_products as run

    return run(_wh(spark, folder).transactions)


# Sampling and synthetic tables

def popularity_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Pareto popularity weight per customer."""
    from shelfwise.operators.sampling import popularity_weights as weights

    return weights(load_raw(spark, folder).customers, "customer_id", "pareto", 2.0, seed=42)


def product_popularity_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Zipf popularity weight per product."""
    from shelfwise.operators.sampling import popularity_weights as weights

    return weights(load_raw(spark, folder).products, "product_id", "zipf", 1.5, seed=42)


def sample_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """A product drawn per purchase row, weighted by stock."""
    from shelfwise.operators.sampling import file_positions
    from shelfwise.operators.sampling import sample_foreign_key as sample

    raw = load_raw(spark, folder)
    facts = file_positions(raw.purchases.select("_file", "_row")).select("row_number")
    stock = T.dimension(raw.products, "product_id", ["stock_quantity"])
    return sample(facts, "row_number", stock, "product_id", "stock_quantity", seed=42,
                  salt="product", out="sampled_product_id").select(
        "row_number", "sampled_product_id")


def seasonal_thinning(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded transactions kept after thinning November and December."""
    from shelfwise.operators.sampling import seasonal_thinning as thin

    return thin(_wh(spark, folder).transactions).select("transaction_id", "transaction_date")


def _check_stand_in(spark: SparkSession, folder: str, table: str) -> None:
    from shelfwise.sources.raw import read_raw_parquet

    read_raw_parquet(spark, f"{folder}/{table}.parquet", table)


def synth_customers(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic customer master."""
    from shelfwise.operators.synth import synth_customers as synth

    _check_stand_in(spark, folder, "customers")
    return synth(spark)


def synth_products(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic product master."""
    from shelfwise.operators.synth import synth_products as synth

    _check_stand_in(spark, folder, "products")
    return synth(spark)


def synth_stores(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic store master."""
    from shelfwise.operators.synth import synth_stores as synth

    _check_stand_in(spark, folder, "stores")
    return synth(spark)


def synth_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic sales feed keyed to the given masters."""
    from shelfwise.operators.synth import synth_transactions as synth

    raw = load_raw(spark, folder)
    return synth(spark, raw.customers, raw.products, raw.stores)


def generate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Four synthetic raw tables written as CSV; returns their row counts."""
    from shelfwise.operators.synth import generate_raw_tables as generate

    _check_stand_in(spark, folder, "purchases")
    return generate(spark, scratch_folder(spark, "generated"))


# Streaming

def _feed_glob(folder: str) -> str:
    # A stream source must be a folder or a glob; this glob matches exactly the feed file.
    return f"{folder}/purchases.parq[u]et"


def stream_ingest_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The feed ingested as a stream; returns the loaded transactions."""
    from shelfwise.streaming.ingest import read_ingested, start_ingest

    base = scratch_folder(spark, "ingest")
    products = load_raw(spark, folder).products
    start_ingest(spark, _feed_glob(folder), products, f"{base}/transactions",
                 f"{base}/_checkpoint").awaitTermination()
    return read_ingested(spark, f"{base}/transactions").select(
        "transaction_id", "transaction_date", "customer_id", "product_id", "store_id", "quantity",
        "total_amount", "payment_method", "transaction_datetime", "year", "month", "profit",
        "profit_margin")


def stream_daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming daily revenue per store; returns the current totals."""
    from shelfwise.streaming.daily_revenue import (
        read_daily_store_revenue, start_daily_store_revenue,
    )
    from shelfwise.streaming.ingest import start_ingest

    base = scratch_folder(spark, "daily")
    products = load_raw(spark, folder).products
    start_ingest(spark, _feed_glob(folder), products, f"{base}/transactions",
                 f"{base}/_ingest_checkpoint").awaitTermination()
    start_daily_store_revenue(spark, f"{base}/transactions", f"{base}/daily",
                              f"{base}/_daily_checkpoint").awaitTermination()
    return read_daily_store_revenue(spark, f"{base}/daily")


def stream_corrected_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming daily revenue per store in which a corrected sale replaces the first report."""
    from shelfwise.streaming.corrected_revenue import read_corrected_revenue, start_corrected_revenue

    base = scratch_folder(spark, "corrected")
    start_corrected_revenue(spark, _feed_glob(folder), f"{base}/versions", f"{base}/_checkpoint").awaitTermination()
    return read_corrected_revenue(spark, f"{base}/versions")


# Models

def rfm_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Five k-means clusters of customers on standardised RFM."""
    from shelfwise.operators.models import rfm_kmeans_clusters as clusters

    return clusters(write_intermediate(R.rfm_metrics(_wh(spark, folder).transactions), "rfm_metrics"))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month revenue forecast per category."""
    from shelfwise.operators.models import monthly_revenue_forecast as forecast

    return forecast(_wh(spark, folder).fact_sales)


def repeat_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's probability of buying again within 90 days."""
    from shelfwise.operators.models import repeat_purchase_propensity as propensity

    wh = _wh(spark, folder)
    sales = write_intermediate(wh.transactions.select("customer_id", "transaction_date", "total_amount"), "sales")
    return propensity(sales, wh.customers)
