"""Statistical laws and reproducibility of the hashed samplers and generators."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelfwise.operators import sampling as S
from shelfwise.operators import synth as G
from shelfwise.operators.transform import price_columns
from shelfwise.sources.raw import load_raw


def test_key_format_does_not_truncate(spark):
    df = spark.createDataFrame([(7,), (1234567,)], "n long")
    assert [r[0] for r in df.select(S.format_key(F.col("n"), "CUST", 6)).collect()] == \
        ["CUST000007", "CUST1234567"]


def test_pareto_weights_follow_the_law(spark):
    ids = spark.range(20000).select(F.format_string("C%06d", "id").alias("customer_id"))
    w = S.popularity_weights(ids, "customer_id", "pareto", 2.0, seed=42)
    rows = w.select("raw", "weight").collect()
    n = len(rows)
    assert abs(sum(r.weight for r in rows) - 1.0) < 1e-9
    raws = sorted(r.raw for r in rows)
    worst = max(abs((i + 1) / n - (1 - t ** -2.0)) for i, t in enumerate(raws))
    assert worst < 1.63 / math.sqrt(n)


def test_zipf_draws_share_of_ones(spark):
    ids = spark.range(20000).select(F.format_string("P%06d", "id").alias("product_id"))
    w = S.popularity_weights(ids, "product_id", "zipf", 1.5, seed=42)
    n = 20000
    ones = w.filter(F.col("raw") == 1.0).count() / n
    assert abs(ones - 0.383) < 3 * math.sqrt(0.236 / n)
    assert w.filter((F.col("raw") < 1) | (F.col("raw") != F.floor("raw"))).count() == 0


def test_weights_do_not_depend_on_partitioning(spark):
    ids = spark.range(500).select(F.format_string("C%04d", "id").alias("k"))
    a = S.popularity_weights(ids.repartition(1), "k", seed=7).collect()
    b = S.popularity_weights(ids.repartition(13), "k", seed=7).collect()
    assert sorted(a) == sorted(b)


def test_sample_foreign_key_frequencies(spark):
    dim = spark.createDataFrame([("a", 1), ("b", 3), ("c", 0), ("d", None), ("e", 6)],
                                "key string, w int")
    n = 20000
    facts = spark.range(1, n + 1).withColumnRenamed("id", "row")
    out = S.sample_foreign_key(facts, "row", dim, "key", "w", seed=42, out="picked", cells=7)
    counts = dict(out.groupBy("picked").count().collect())
    assert out.count() == n and set(counts) <= {"a", "b", "e"}
    for key, w in (("a", 1), ("b", 3), ("e", 6)):
        p = w / 10
        assert abs(counts.get(key, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    again = S.sample_foreign_key(facts.repartition(5), "row", dim.repartition(3), "key", "w",
                                 seed=42, out="picked", cells=7)
    assert sorted(out.collect()) == sorted(again.collect())


def test_seasonal_thinning_rate_and_determinism(spark):
    start = date(2022, 1, 1)
    rows = [(f"T{i:06d}", start + timedelta(days=i % 730)) for i in range(30000)]
    df = spark.createDataFrame(rows, "transaction_id string, transaction_date date")
    kept = S.seasonal_thinning(df, seed=42)
    listed = df.filter(F.month("transaction_date").isin(11, 12)).count()
    kept_listed = kept.filter(F.month("transaction_date").isin(11, 12)).count()
    assert abs(kept_listed - 0.7 * listed) <= 4 * math.sqrt(0.21 * listed) + 1
    assert kept.filter(~F.month("transaction_date").isin(11, 12)).count() == df.count() - listed
    shuffled = S.seasonal_thinning(df.repartition(7).orderBy(F.rand(1)), seed=42)
    assert sorted(kept.collect()) == sorted(shuffled.collect())


def test_synthetic_customers_products_stores(spark):
    cust = G.synth_customers(spark, 20000)
    assert cust.select("customer_id").distinct().count() == 20000
    shares = {r[0]: r[1] / 20000 for r in cust.groupBy("customer_segment").count().collect()}
    for tier, weight in zip(G.TIERS, G.TIER_WEIGHTS):
        assert abs(shares[tier] - weight) < 0.015
    reg = cust.agg(F.min("registration_date"), F.max("registration_date")).first()
    assert reg[0] >= date(2019, 12, 31) and reg[1] <= date(2024, 12, 31)
    assert cust.filter(F.length("zip_code") != 5).count() == 0
    nulls = cust.select(*[F.count_if(F.col(c).isNull()) for c in cust.columns]).first()
    assert sum(nulls) == 0
    prod = G.synth_products(spark, 1000).collect()
    assert all(abs(float(p.cost_price) - 0.6 * float(p.unit_price)) <= 0.011 for p in prod)
    assert all(p.product_name.endswith(p.category.split(" ")[0] + " Item") for p in prod)
    assert all(5 <= float(p.unit_price) <= 500 for p in prod)
    stores = G.synth_stores(spark, 1000).collect()
    assert all(s.store_name.split(" ")[-1] in G.STORE_SUFFIXES for s in stores)
    assert all(date(2014, 12, 31) <= s.opening_date <= date(2023, 12, 31) for s in stores)


@pytest.mark.parametrize("partitions", ["4", "11"])
def test_synthetic_transactions(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        cust, prod, shop = (G.synth_customers(spark, 2000), G.synth_products(spark, 100),
                            G.synth_stores(spark, 10))
        tx = G.synth_transactions(spark, cust, prod, shop, attempts=50000)
        rows = tx.count()
        assert abs(rows - 50000 * (1 - 0.3 * 182 / 1095)) <= 0.01 * 50000
        assert tx.join(cust, "customer_id", "left_anti").count() == 0
        assert tx.join(prod, "product_id", "left_anti").count() == 0
        repriced = tx.select("transaction_id", *[c.alias(f"r_{n}") for n, c in price_columns().items()],
                             "gross_amount", "total_amount")
        assert repriced.filter((F.col("r_gross_amount") != F.col("gross_amount")) |
                               (F.col("r_total_amount") != F.col("total_amount"))).count() == 0
        pay = {r[0]: r[1] / rows for r in tx.groupBy("payment_method").count().collect()}
        for method, weight in zip(G.PAYMENTS, G.PAYMENT_WEIGHTS):
            assert abs(pay[method] - weight / 100) < 0.01
        digest = tx.select(F.sum(F.xxhash64(*tx.columns).cast("decimal(38,0)"))).first()[0]
        test_synthetic_transactions.digests.append(digest)
        assert len(set(test_synthetic_transactions.digests)) == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


test_synthetic_transactions.digests = []


def test_sample_over_sample_tables(spark):
    raw = load_raw(spark, data_dir("sf0.001"))
    facts = S.file_positions(raw.purchases.select("_file", "_row"))
    assert facts.agg(F.min("row_number"), F.max("row_number")).first() == (1, raw.purchases.count())


def test_dataframe_level_draws(spark):
    df = spark.range(1, 20001).withColumnRenamed("id", "n")
    out = S.assign_weighted(df, "n", "tier", ["a", "b"], [1, 3], seed=1)
    out = S.assign_uniform(out, "n", "size", 5, 10, seed=1)
    out = S.format_keys(out, "n", "K", 5)
    share_b = out.filter(F.col("tier") == "b").count() / 20000
    assert abs(share_b - 0.75) < 0.02
    sizes = out.agg(F.min("size"), F.max("size")).first()
    assert (sizes[0], sizes[1]) == (5, 9)
    assert out.filter(~F.col("n").rlike("^K[0-9]{5}$")).count() == 0


def test_missing_values_counts_nan_in_float_columns(spark):
    from shelfwise.operators.quality import null_cells

    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "c")], "x double, y string")
    assert df.agg(null_cells(df)).first()[0] == 3


def test_generated_files_are_identical_at_any_partitioning(spark):
    import glob
    import hashlib
    import tempfile

    digests = []
    for n in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            counts = dict(G.generate_raw_tables(spark, root, customers=300, products=40,
                                                stores=6, attempts=3000).collect())
            assert counts["customers"] == 300 and counts["stores"] == 6
            files = sorted(glob.glob(f"{root}/*/part-*.csv"))
            digests.append(hashlib.sha256(b"".join(open(f, "rb").read() for f in files)).hexdigest())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert digests[0] == digests[1]
