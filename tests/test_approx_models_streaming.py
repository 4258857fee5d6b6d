"""Error bounds of the approximate queries, model laws, streaming restarts and
incremental loads, each checked against an exact or brute-force answer."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_dir
from shelfwise.operators import approx as X
from shelfwise.operators import models as ML
from shelfwise.operators import rfm as R
from shelfwise.operators.sampling import file_positions
from shelfwise.operators.transform import clean_transactions, enrich_customers
from shelfwise.plans.incremental import (
    init_lifetimes, merge_transactions, read_lifetimes, read_transactions, upsert_lifetimes,
)
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.raw import load_raw
from shelfwise.streaming.daily_revenue import read_daily_store_revenue, start_daily_store_revenue
from shelfwise.streaming.ingest import read_ingested, start_ingest


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_approx_monthly_customers_within_bounds(spark, folder):
    wh = Warehouse.open(spark, folder)
    exact = dict(wh.transactions.filter(F.col("transaction_date").isNotNull()).groupBy(
        F.format_string("%04d-%02d", "year", "month")).agg(F.count_distinct("customer_id")).collect())
    total = wh.transactions.filter(F.col("transaction_date").isNotNull()).agg(
        F.count_distinct("customer_id")).first()[0]
    rows = X.approx_monthly_customers(wh.transactions).collect()
    assert {r.year_month for r in rows} == set(exact)
    for r in rows:
        e = exact[r.year_month]
        assert abs(r.approx_customers - e) <= max(0.05 * e, 2 if e < 40 else 0)
        assert abs(r.approx_customers_total - total) <= 0.05 * total
    assert rows[0].approx_customers_total <= sum(r.approx_customers for r in rows)


def test_approx_percentiles_are_values_near_the_rank(spark, folder):
    fact = Warehouse.open(spark, folder).fact_sales
    values = {}
    for r in fact.select("category", "total_amount").collect():
        values.setdefault(r.category, []).append(r.total_amount)
    for r in X.approx_amount_percentiles(fact).collect():
        vals = sorted(values[r.category])
        n = len(vals)
        assert r.transactions == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_approx_rfm_scores_respect_the_boundaries(spark, folder):
    metrics = R.rfm_metrics(Warehouse.open(spark, folder).transactions)
    bounds = X.quintile_bounds(metrics)
    rows = metrics.collect()
    n = len(rows)
    for col in ("recency_days", "frequency", "monetary_value"):
        vals = sorted(getattr(r, col) for r in rows if getattr(r, col) is not None)
        for k, b in enumerate(bounds[col], start=1):
            lo = sum(1 for v in vals if v < b)
            hi = sum(1 for v in vals if v <= b)
            assert lo - 0.01 * n <= k * n / 5 <= hi + 0.01 * n
    scored = {r.customer_id: r for r in X.approx_rfm_scores(metrics).collect()}
    for r in rows:
        s = scored[r.customer_id]
        assert s.f_score == 1 + sum(1 for b in bounds["frequency"] if b < r.frequency)


def test_approx_top_products_bounds(spark, folder):
    tx = Warehouse.open(spark, folder).transactions
    exact = dict(tx.filter(F.col("product_id").isNotNull()).groupBy("product_id").count().collect())
    n = tx.count()
    tenth = sorted(exact.values(), reverse=True)[9]
    top = X.approx_top_products(tx).collect()
    assert len(top) == 10
    for r in top:
        assert abs(r.est_count - exact[r.product_id]) <= 0.001 * n
        assert exact[r.product_id] >= tenth - 0.002 * n
    listed = {r.product_id for r in top}
    assert all(p in listed for p, c in exact.items() if c > tenth + 0.002 * n)


def test_kmeans_laws(spark, folder):
    metrics = R.rfm_metrics(Warehouse.open(spark, folder).transactions)
    out = ML.rfm_kmeans_clusters(metrics)
    z, _ = ML.standardise(metrics.filter(F.col("customer_id").isNotNull()
                                         & F.col("recency_days").isNotNull()), ML.RFM_FEATURES)
    joined = z.join(out, "customer_id").collect()
    pts = np.array([[r[f"z_{c}"] for c in ML.RFM_FEATURES] for r in joined])
    labels = np.array([r.cluster for r in joined])
    assert len(set(labels)) == 5
    centres = np.array([pts[labels == c].mean(axis=0) for c in range(5)])
    dists = np.linalg.norm(pts[:, None, :] - centres[None, :, :], axis=2)
    assert np.allclose(dists[np.arange(len(pts)), labels], [r.distance for r in joined], atol=1e-6)
    assert (dists.argmin(axis=1) == labels).mean() > 0.999


def test_forecast_recovers_trend_and_season(spark):
    # made-up history: revenue = 1000 + 10·t plus +50 in December, for one category
    rows = []
    for t in range(36):
        y, m = 2022 + t // 12, t % 12 + 1
        rows.append(("Toys", f"{y}-{m:02d}-15", y, m, float(1000 + 10 * (y * 12 + m - 1) + (50 if m == 12 else 0))))
    fact = spark.createDataFrame(rows, "category string, d string, year int, month int, total_amount double") \
        .withColumn("transaction_date", F.to_date("d"))
    out = {r.year_month: r for r in ML.monthly_revenue_forecast(fact).collect()}
    assert len(out) == 12 and "2025-01" in out and "2025-12" in out
    t_dec = 2025 * 12 + 11
    assert abs(float(out["2025-12"].forecast_revenue) - (1000 + 10 * t_dec + 50)) < 8
    assert float(out["2025-12"].forecast_revenue) > float(out["2025-11"].forecast_revenue) + 30


def test_propensity_beats_chance_on_held_out_customers(spark):
    tx = Warehouse.open(spark, data_dir("sf0.01")).transactions
    # About 700 held-out customers put the standard error of the AUC near 0.02,
    # so 0.6 is five standard errors above a coin toss.
    assert ML.holdout_auc(tx) > 0.6


def test_propensity_in_a_session_that_observed_a_metric(spark):
    # Customers and sales are made up for the test.
    day = dt.date(2024, 1, 1)
    rows = [(f"C{i}", day + dt.timedelta(days=(i * 37 + j * 50) % 360), 10.0 + i) for i in range(20) for j in range(1 + i % 4)]
    sales = spark.createDataFrame(rows, "customer_id string, transaction_date date, total_amount double")
    count = Observation("rows")
    sales.observe(count, F.count(F.lit(1)).alias("n")).collect()
    assert count.get == {"n": len(rows)}
    found = ML.repeat_purchase_propensity(sales, sales.select("customer_id").distinct()).collect()
    assert len(found) == 20 and all(0 < r["propensity"] < 1 for r in found)


def _split(spark, folder, fraction=0.4):
    raw = load_raw(spark, folder)
    pos = file_positions(raw.purchases)
    cut = int(pos.count() * fraction)
    return raw, pos.filter(F.col("row_number") <= cut).drop("row_number"), \
        pos.filter(F.col("row_number") > cut).drop("row_number")


def test_stream_ingest_resumes_without_loss_or_duplicates(spark):
    raw, first, rest = _split(spark, data_dir("sf0.001"))
    base = scratch()
    # the feed arrives as two files; the job is stopped after the first and restarted
    first.drop("_file", "_row").write.parquet(f"{base}/feed/part-0")
    src = f"{base}/feed/*"
    sink, ck = f"{base}/transactions", f"{base}/_ck"
    start_ingest(spark, src, raw.products, sink, ck).awaitTermination()
    rest.drop("_file", "_row").write.parquet(f"{base}/feed/part-1")
    start_ingest(spark, src, raw.products, sink, ck).awaitTermination()
    start_ingest(spark, src, raw.products, sink, ck).awaitTermination()
    got = read_ingested(spark, sink)
    expected = clean_transactions(raw.purchases, raw.products).select(*got.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    daily, dck = f"{base}/daily", f"{base}/_dck"
    start_daily_store_revenue(spark, sink, daily, dck).awaitTermination()
    result = read_daily_store_revenue(spark, daily)
    batch = expected.filter(F.col("transaction_date").isNotNull()).groupBy(
        F.col("transaction_date").alias("sale_date"), "store_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0


def test_incremental_loads_equal_a_full_load(spark):
    raw, first, rest = _split(spark, data_dir("sf0.001"), 0.3)
    base = scratch()
    table, root = f"{base}/tx", f"{base}/customers"
    merge_transactions(spark, table, first, raw.products, "one")
    init_lifetimes(spark, root, enrich_customers(raw.customers,
                                                 clean_transactions(first, raw.products)))
    new_rows = merge_transactions(spark, table, rest, raw.products, "two")
    assert upsert_lifetimes(spark, root, new_rows, "two")
    assert not upsert_lifetimes(spark, root, new_rows, "two")
    merge_transactions(spark, table, rest, raw.products, "three")
    full = clean_transactions(raw.purchases, raw.products)
    got = read_transactions(spark, table).select(*full.columns)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    lifetimes = read_lifetimes(spark, root)
    expected = enrich_customers(raw.customers, full).select(*lifetimes.columns)
    assert lifetimes.exceptAll(expected).count() == 0 and expected.exceptAll(lifetimes).count() == 0


def test_stream_batch_of_only_repeats_adds_nothing(spark):
    from conftest import product, raw_frame, sale
    from shelfwise.sources.schemas import PURCHASES

    base = scratch()
    products = raw_frame(spark, "products", [product("P1")])

    def write(name, rows):
        values = [tuple(r.get(f.name) for f in PURCHASES.fields) for r in rows]
        spark.createDataFrame(values, PURCHASES).coalesce(1).write.parquet(f"{base}/feed/{name}")

    # made-up feed: T2 is corrected within the first file; the second file only resends ids
    write("part-0", [sale("T1", qty=1), sale("T2", qty=2), sale("T2", qty=9), sale("T3", qty=3)])
    sink, ck = f"{base}/tx", f"{base}/_ck"
    start_ingest(spark, f"{base}/feed/*", products, sink, ck).awaitTermination()
    write("part-1", [sale("T2", qty=7), sale("T1", qty=5)])
    start_ingest(spark, f"{base}/feed/*", products, sink, ck).awaitTermination()
    got = {r.transaction_id: r.quantity for r in read_ingested(spark, sink).collect()}
    assert got == {"T1": 1, "T2": 2, "T3": 3}
