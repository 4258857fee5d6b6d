"""CSV round trips, the versioned warehouse, the clustered fact layout and the export bundle."""

from __future__ import annotations

import contextlib
import io
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, product, raw_frame, sale
from shelfwise.plans.bundle import export_bundle
from shelfwise.plans.etl import BadDates, build_warehouse
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.csv import read_csv, round_trip, write_csv
from shelfwise.sources.raw import load_raw, read_raw_csv, strip_order
from shelfwise.sources.schemas import CUSTOMERS, PRODUCTS


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_awkward_values(spark):
    # made-up master rows: leading zeros, quotes, commas, tabs, line breaks, accents, blanks
    rows = [
        {"customer_id": "C1", "customer_name": "Zoë O'Brien ", "zip_code": "00501",
         "address": "1 \"Quoted\" Way, Apt 2\n(rear)", "city": "São Paulo", "state": "NA"},
        {"customer_id": "C2", "customer_name": "", "zip_code": "12345-6789", "email": None,
         "address": "tab\there", "city": " padded ", "state": "NY"},
        {"customer_id": "C3", "address": "x" * 300, "city": "Y", "state": "CA"},
    ]
    df = strip_order(raw_frame(spark, "customers", rows))
    path = scratch() + "/customers"
    write_csv(df, path)
    back = read_csv(spark, path, CUSTOMERS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_brand_with_comma_and_quote(spark):
    prods = [product("P1", brand='Smith, "Jones" & Co'), product("P2", brand="Ünïcode Ltd")]
    df = strip_order(raw_frame(spark, "products", prods))
    path = scratch() + "/products"
    write_csv(df, path)
    back = {r.product_id: r for r in read_csv(spark, path, PRODUCTS).collect()}
    assert back["P1"].brand == 'Smith, "Jones" & Co' and back["P1"].unit_price == D("10.00")


def test_round_trip_of_the_sample_tables(spark):
    raw = load_raw(spark, data_dir("sf0.001"))
    tables = {t: strip_order(df) for t, df in raw.as_dict().items()}
    out = {r.table_name: r for r in round_trip(tables, scratch()).collect()}
    for name, r in out.items():
        assert r.rows_written == r.rows_read and r.rows_differing == 0, name


def test_raw_csv_reader_checks_the_header(spark):
    path = scratch() + "/stores"
    spark.createDataFrame([("S1", "x")], "store_id string, store_name string").write.options(
        header=True).csv(path)
    with pytest.raises(ValueError, match="missing column"):
        read_raw_csv(spark, path, "stores")


def _raw(spark, bad_date=False):
    rows = [sale("A", date="2023-01-01"), sale("B", date="2024-06-01", store="S2")]
    if bad_date:
        rows.append(sale("C", date="2023-02-30"))
    from shelfwise.sources.raw import RawTables

    return RawTables(
        purchases=raw_frame(spark, "purchases", rows),
        customers=raw_frame(spark, "customers", [{"customer_id": "C1", "city": "X",
                                                  "state": "AA", "registration_date": "2022-01-01"}]),
        products=raw_frame(spark, "products", [product("P1")]),
        stores=raw_frame(spark, "stores", [{"store_id": "S1", "store_name": "One", "city": "X",
                                            "state": "AA", "store_size_sqft": 5000,
                                            "opening_date": "2020-01-01", "region": "East"}]))


def test_strict_build_fails_before_writing(spark):
    root = scratch() + "/wh"
    with pytest.raises(BadDates):
        build_warehouse(_raw(spark, bad_date=True), root, strict=True)
    with pytest.raises(Exception):
        spark.read.json(root + "/_current").collect()


def test_build_is_repeatable_and_partitions_the_fact(spark):
    root = scratch() + "/wh"
    raw = _raw(spark, bad_date=True)
    first = build_warehouse(raw, root, strict=False)
    counts1 = dict(first.counts.collect())
    second = build_warehouse(raw, root, strict=False)
    counts2 = dict(second.counts.collect())
    assert counts1 == counts2 == {"Customers": 1, "Products": 1, "Stores": 1, "Transactions": 3,
                                  "Fact Sales": 3}
    assert first.report.count() == 16
    from shelfwise.sources.published import current_run
    from shelfwise.sources.warehouse import read_warehouse

    assert current_run(spark, root) == second.run_id != first.run_id

    fact = read_warehouse(spark, root)["fact_sales"]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        fact.filter(F.col("year") == 2023).explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(year" in buf.getvalue()
    assert fact.filter(F.col("year").isNull()).count() == 1


def test_build_writes_transactions_once(spark):
    from pathlib import Path

    from shelfwise.plans.checkpoints import checkpoint_root

    def copies() -> set[Path]:
        return set(Path(checkpoint_root(spark).removeprefix("file:")).glob("shelfwise-transactions-*"))

    before = copies()
    build_warehouse(_raw(spark, bad_date=True), scratch() + "/wh", strict=False)
    assert copies() == before


def test_checked_purchases_from_loaded_transactions(spark):
    from shelfwise.operators import quality

    # made-up feed: repeated ids whose first or later row has a bad or missing date, and rows without an id
    days = [("T1", "2023-01-05"), ("T1", "bad"), ("T2", "2023-02-30"), ("T2", "2023-03-01"), ("T3", None), ("T3", "bad"),
            (None, "worse"), (None, "2023-01-01"), ("T4", "2023-01-06")]
    sales = [sale(key, qty=i + 1) | {"transaction_date": day} for i, (key, day) in enumerate(days)]
    raw = _raw(spark)
    raw = type(raw)(raw_frame(spark, "purchases", sales), raw.customers, raw.products, raw.stores)
    firsts = quality.first_purchases(raw.purchases, Warehouse(raw).transactions)
    assert sorted(str(r["transaction_date"]) for r in firsts.collect()) == [
        "2023-01-05", "2023-01-06", "2023-02-30", "None", "worse"]
    assert sorted(quality.raw_ingest_check(raw.as_dict(), firsts).collect()) == \
        sorted(quality.raw_ingest_check(raw.as_dict()).collect())


def test_export_bundle_counts_written_rows(spark):
    wh = Warehouse(load_raw(spark, data_dir("sf0.001")))
    root = scratch() + "/bundle"
    counts = dict(export_bundle(wh, root).collect())
    assert counts["kpi_summary"] == 6
    assert counts["transactions"] == wh.transactions.count()
    assert counts["customers"] == wh.customers.count()
    again = dict(export_bundle(wh, root).collect())
    assert again == counts


def test_small_extracts_are_single_sorted_files(spark):
    import glob

    wh = Warehouse(load_raw(spark, data_dir("sf0.001")))
    root = scratch() + "/bundle"
    export_bundle(wh, root).collect()
    files = glob.glob(f"{root}/monthly_summary/part-*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()[1:]
    months = [line.split(",")[0] for line in lines]
    assert months == sorted(months) and len(months) == len(set(months))


def test_pipeline_from_csv_equals_pipeline_from_parquet(spark):
    raw = load_raw(spark, data_dir("sf0.001"))
    folder = scratch()
    for name, df in raw.as_dict().items():
        write_csv(strip_order(df).coalesce(1), f"{folder}/{name}.csv")
    from_csv = Warehouse.open(spark, folder, fmt="csv")
    from_parquet = Warehouse(raw)
    for table in ("transactions", "customers", "fact_sales"):
        a, b = getattr(from_csv, table), getattr(from_parquet, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_clustered_write_splits_a_hot_day(spark):
    import glob

    from shelfwise.sources.warehouse import write_clustered

    # made-up fact: one day holds most rows
    rows = [("2023-05-01", 2023, "Toys", "East", i) for i in range(4000)]
    rows += [(f"2023-06-{d:02d}", 2023, "Toys", "West", d) for d in range(1, 29)]
    df = spark.createDataFrame(rows, "d string, year int, category string, region string, n int") \
        .withColumn("transaction_date", F.to_date("d")).drop("d")
    path = scratch() + "/fact"
    write_clustered(df, path, files_per_partition_value=8)
    files = glob.glob(f"{path}/year=2023/*.parquet")
    assert len(files) >= 4
    back = spark.read.parquet(path)
    assert back.count() == df.count()
