"""Rules at the edges: summer time, late sales, replays, distinct counts, missing categories, hot keys."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_dir, product, raw_frame, sale
from shelfwise import jobs
from shelfwise.functions.calendar import parse_date, parse_datetime
from shelfwise.operators import approx, models, quality, transform
from shelfwise.streaming.daily_revenue import read_daily_store_revenue, read_final_days, start_daily_store_revenue
from shelfwise.streaming.ingest import ingest_batch, is_published, write_batch


def test_times_skipped_by_summer_time_stay(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2024-03-10", "02:30:00")], "d string, t string").select(
            parse_datetime(parse_date("d"), "t").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2024-03-10 02:30:00"


def transactions(spark, rows):
    return spark.createDataFrame(rows, "transaction_date date, store_id string, total_amount decimal(18,2)")


def test_sales_thirty_days_late_count_and_final_days_are_known(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = (spark, f"{base}/tx", f"{base}/out", f"{base}/state")
    latest = dt.date(2024, 3, 31)
    write_batch(transactions(spark, [(latest, "S1", Decimal(5))]), args[1], 0)
    start_daily_store_revenue(*args).awaitTermination()
    late = [(latest - dt.timedelta(days=n), "S1", Decimal(n)) for n in (30, 31)]
    write_batch(transactions(spark, late[:1]), args[1], 1)
    start_daily_store_revenue(*args).awaitTermination()
    totals = {r["sale_date"]: r["revenue"] for r in read_daily_store_revenue(spark, args[2]).collect()}
    assert totals == {latest: Decimal(5), late[0][0]: Decimal(30)}
    assert read_final_days(spark, args[2]).count() == 0
    assert read_final_days(spark, args[2], late_days=29).count() == 1


def test_a_replayed_batch_leaves_the_sink_untouched(spark):
    sink = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tx"
    assert not is_published(spark, sink, 0)
    write_batch(transactions(spark, [(dt.date(2024, 1, 1), "S1", Decimal(5))]), sink, 0)
    files = sorted(spark.read.parquet(sink).inputFiles())
    ingest_batch(spark.range(1).toDF("x"), 0, None, sink)
    assert sorted(spark.read.parquet(sink).inputFiles()) == files


def test_total_customers_never_exceed_the_sum_of_months(spark):
    for seed in range(4):
        tx = spark.range(12_000).select(
            F.concat(F.lit(f"C{seed}-"), "id").alias("customer_id"),
            F.add_months(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 12).cast("int")).alias("transaction_date")) \
            .withColumns({"year": F.year("transaction_date"), "month": F.month("transaction_date")})
        rows = approx.approx_monthly_customers(tx).collect()
        assert rows[0]["approx_customers_total"] <= sum(r["approx_customers"] for r in rows)


def test_sales_without_category_have_a_season(spark):
    rows = [(None, dt.date(y, m, 1), y, m, Decimal(900 if m == 12 else 100)) for y in (2022, 2023) for m in range(1, 13)]
    fact = spark.createDataFrame(rows, "category string, transaction_date date, year int, month int, "
                                       "total_amount decimal(18,2)")
    peak = max(models.monthly_revenue_forecast(fact).collect(), key=lambda r: r["forecast_revenue"])
    assert peak["year_month"] == "2024-12" and peak["seasonal_offset"] > 300


def test_negative_rows_are_counted_and_invalid_rows_are_given(spark):
    count = Observation("count")
    rows = raw_frame(spark, "purchases", [sale("T1"), sale("T2", qty=-1), sale("T3", qty=-2)])
    assert quality.negative_amounts(rows, count=count).count() == 2 and count.get == {"negative_rows": 2}
    given = jobs.invalid_references(spark, data_dir("sf0.001")).groupBy("reference").count().collect()
    counted = jobs.referential_integrity(spark, data_dir("sf0.001")).collect()
    assert {tuple(r) for r in given} == {tuple(r) for r in counted if r[1]}


def test_a_hot_key_is_split_when_the_master_is_large(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        products = raw_frame(spark, "products", [product(f"P{i}") for i in range(300)])
        lines = spark.range(0, 200_000, 1, 8).select(
            F.when(F.col("id") % 2 == 0, "P1").otherwise(F.concat(F.lit("P"), F.col("id") % 300)).alias("product_id"),
            F.sha2(F.col("id").cast("string"), 256).alias("note"))
        joined = lines.join(transform.dimension(products, "product_id", ["category"]), "product_id", "left")
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
