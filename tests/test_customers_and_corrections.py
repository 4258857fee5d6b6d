"""Related products, refunds, cohorts, reach, quarantine, published results and corrected streams on small feeds."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import product, raw_frame, sale
from shelfwise import jobs
from shelfwise.functions.calendar import parse_date, parse_datetime
from shelfwise.operators import planning, reach
from shelfwise.operators.refunds import refund_check
from shelfwise.plans import quarantine
from shelfwise.sources.schemas import PURCHASES
from shelfwise.streaming.corrected_revenue import read_corrected_revenue, start_corrected_revenue
from shelfwise.streaming.daily_revenue import read_daily_store_revenue, start_daily_store_revenue
from shelfwise.streaming.ingest import start_ingest


def test_reach_is_close_for_any_span(spark):
    rng, start = random.Random(6), dt.date(2024, 1, 10)
    rows = [(start + dt.timedelta(days=rng.randrange(100)), f"C{int(rng.random() ** 3 * 6000)}", rng.choice(["Toys", "Food", None]))
            for _ in range(20_000)]
    summary = reach.daily_customers(spark.createDataFrame(rows, "transaction_date date, customer_id string, category string"))
    days = [(start, start), (dt.date(2024, 1, 20), dt.date(2024, 4, 3)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
            (dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
    found = reach.customer_reach(summary, spark.createDataFrame(days, "from_date date, to_date date")).collect()
    assert len(found) == len(days) * 3
    for first, last, category, customers, total in found:
        inside = [(c, k) for day, c, k in rows if first <= day <= last]
        for estimate, exact in ((customers, len({c for c, k in inside if k == category})), (total, len({c for c, _ in inside}))):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_unusual_days_are_far_from_the_median(spark):
    first = dt.date(2024, 3, 1)
    levels = [100, 110, 100, 120, 100, 130, 120, 160, 161]
    rows = [(first + dt.timedelta(days=n), "S1", Decimal(level)) for n, level in enumerate(levels[:8])]
    for last, unusual in ((160, False), (161, True)):
        rows[7] = (first + dt.timedelta(days=7), "S1", Decimal(last))
        found = planning.unusual_store_days(spark.createDataFrame(rows, "transaction_date date, store_id string, total_amount decimal(18,2)"))
        assert [tuple(r[2:]) for r in found.collect()] == [(Decimal(last), Decimal(110), Decimal(10), unusual)]


def test_quarantine_keeps_every_row_once_and_replaces_the_set_before(spark, tmp_path):
    feed = [sale("T1"), sale("T1"), sale("T2"), sale("T2", payment=None), sale("T3", date="2023-02-30"), sale("T4", customer=None),
            sale("T5", total="1.00"), sale("T6", qty=-1), sale("T7", product="P9", store="S9")]
    masters = {"customers": raw_frame(spark, "customers", [{"customer_id": "C1"}]), "products": raw_frame(spark, "products", [product("P1")]),
               "stores": raw_frame(spark, "stores", [{"store_id": "S1"}])}
    for rows in (feed[:3], feed):
        quarantine.quarantine_purchases(raw_frame(spark, "purchases", rows), masters, str(tmp_path))
    accepted, rejected = quarantine.read_accepted(spark, str(tmp_path)), quarantine.read_rejected(spark, str(tmp_path))
    assert accepted.columns == PURCHASES.names and sorted(r[0] for r in accepted.collect()) == ["T1", "T6"]
    assert {r["transaction_id"]: [f for f in quarantine.FAULTS if r[f]] for r in rejected.collect()} == {
        "T2": ["conflicting_copy"], "T3": ["bad_date"], "T4": ["unknown_customer"], "T5": ["wrong_amounts"],
        "T7": ["unknown_product", "unknown_store"]}


@pytest.mark.parametrize("job", [
    jobs.export_customers, jobs.export_products, jobs.export_stores, jobs.export_transactions, jobs.monthly_summary,
    jobs.subcategory_performance, jobs.store_performance, jobs.kpi_summary, jobs.build_warehouse, jobs.export_bundle,
    jobs.clustered_fact_write, jobs.csv_round_trip], ids=lambda job: job.__name__)
def test_a_second_run_replaces_the_first(spark, folder, tmp_path, job):
    from shelfwise.sources.published import current_run

    small, out = folder.replace("sf0.01", "sf0.001"), str(tmp_path)
    first = job(spark, small, out=out).count()
    before = current_run(spark, out)
    again = job(spark, small, out=out)
    assert again.count() == first and current_run(spark, out) != before
    files = " ".join(again.inputFiles())
    assert current_run(spark, out) in files and before not in files


def write_feed(spark, path, rows):
    values = [tuple(r.get(f.name) for f in PURCHASES.fields) for r in rows]
    spark.createDataFrame(values, PURCHASES).coalesce(1).write.parquet(path)


def test_a_correction_takes_back_what_it_replaces(spark, tmp_path):
    """A made-up feed in two files, with a stop between them."""
    args = spark, f"{tmp_path}/feed/*", f"{tmp_path}/versions", f"{tmp_path}/progress"
    ten, twelve = sale("T1", total="10.00"), sale("T1", total="12.00")
    write_feed(spark, f"{tmp_path}/feed/part-0", [ten, sale("T2", total="5.00"), twelve, ten])
    start_corrected_revenue(*args).awaitTermination()
    assert [tuple(r[1:]) for r in read_corrected_revenue(spark, args[2]).collect()] == [("S1", 2, 1, Decimal("17.00"))]
    write_feed(spark, f"{tmp_path}/feed/part-1", [ten, twelve, sale("T2", store="S2", total="6.00"), sale("T3", date="N/A")])
    for _ in range(2):
        start_corrected_revenue(*args).awaitTermination()
        assert {r["store_id"]: tuple(r[2:]) for r in read_corrected_revenue(spark, args[2]).collect()} == {
            "S1": (1, 1, Decimal("12.00")), "S2": (1, 1, Decimal("6.00"))}


def test_a_later_file_may_cover_the_whole_period_anew(spark, tmp_path):
    products = raw_frame(spark, "products", [product("P1")])
    ingest = spark, f"{tmp_path}/feed/*", products, f"{tmp_path}/tx", f"{tmp_path}/p1"
    daily = spark, f"{tmp_path}/tx", f"{tmp_path}/daily", f"{tmp_path}/p2"
    for n, total in enumerate(("5.00", "11.00")):
        write_feed(spark, f"{tmp_path}/feed/part-{n}", [sale(f"T{n}a", date="2024-01-05", total=total), sale(f"T{n}b", date="2024-03-31")])
        for _ in range(2):
            start_ingest(*ingest).awaitTermination()
            start_daily_store_revenue(*daily).awaitTermination()
    totals = {r["sale_date"]: r["revenue"] for r in read_daily_store_revenue(spark, daily[2]).collect()}
    assert totals[dt.date(2024, 1, 5)] == Decimal("16.00") and len(totals) == 2


def test_a_time_with_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2024-03-10", "10:00:00\n"), ("2024-03-10\n", "10:00:00")], "d string, t string")
    assert [r[0] for r in rows.select(parse_datetime(parse_date("d"), "t")).collect()] == [None, None]
