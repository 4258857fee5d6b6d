"""First-row-per-key and exact n-tiles against brute force, at several partitionings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import raw_frame, sale
from shelfwise.operators.dedup import first_per_key
from shelfwise.operators.ranking import ntile, tile_of_rank
from shelfwise.operators.transform import deduplicate_purchases


def brute_tiles(n: int, k: int) -> list[int]:
    """Reference n-tile assignment: the first n mod k tiles get one extra row."""
    q, r = divmod(n, k)
    sizes = [q + 1 if t < r else q for t in range(k)]
    out = []
    for t, size in enumerate(sizes, start=1):
        out += [t] * size
    return out


@pytest.mark.parametrize("n", [1, 2, 4, 5, 7, 13, 59])
@pytest.mark.parametrize("k", [1, 3, 5, 7])
def test_tile_formula(spark, n, k):
    df = spark.range(n).select(tile_of_rank(F.col("id"), n, k).alias("t"))
    assert [r.t for r in df.orderBy(F.monotonically_increasing_id()).collect()] == brute_tiles(n, k)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_ntile_matches_sorted_reference(spark, partitions):
    rnd = random.Random(7)
    rows = [(f"C{i:04d}", rnd.choice([1, 1, 1, 2, 3, 5, None])) for i in range(203)]
    rows.append((None, 1))
    df = spark.createDataFrame(rows, "customer_id string, v int").repartition(partitions)
    order = [F.col("v").asc_nulls_first(), F.col("customer_id").asc_nulls_first()]
    got = {r.customer_id: r.tile for r in ntile(df, order, 5, "tile", partitions).collect()}

    def key(r):
        return (r[1] is not None, r[1] or 0, r[0] is not None, r[0] or "")

    expected = brute_tiles(len(rows), 5)
    for (cid, _), tile in zip(sorted(rows, key=key), expected):
        assert got[cid] == tile


def test_ntile_equal_values_split_by_id(spark):
    df = spark.createDataFrame([(f"C{i}", 3) for i in range(7)], "customer_id string, f int")
    out = ntile(df, [F.col("f"), F.col("customer_id")], 5, "f_score")
    assert [r.f_score for r in out.orderBy("customer_id").collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_ntile_of_empty_input(spark):
    df = spark.createDataFrame([], "customer_id string, f int")
    assert ntile(df, [F.col("f"), F.col("customer_id")], 5, "s").count() == 0


def test_first_row_wins_and_null_ids_form_one_group(spark):
    # made-up feed: an exact resend, a corrected resend, and three rows without an id
    rows = [sale("T1", qty=1), sale("T2", qty=2), sale("T1", qty=1), sale("T2", qty=5),
            sale(None, qty=7), sale(None, qty=8), sale("T3", qty=3), sale(None, qty=9)]
    df = raw_frame(spark, "purchases", rows)
    out = {r.transaction_id: r.quantity for r in deduplicate_purchases(df).collect()}
    assert out == {"T1": 1, "T2": 2, None: 7, "T3": 3}


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_first_per_key_is_partition_independent(spark, partitions):
    rnd = random.Random(3)
    # made-up rows: 40 keys repeated with different payloads, one hot key a third of rows
    rows = [(rnd.choice(["hot"] * 20 + [f"k{j}" for j in range(40)]), i, rnd.random())
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, _row long, x double").withColumn("_file", F.lit("f"))
    got = {r.k: r._row for r in first_per_key(df.repartition(partitions), ["k"]).collect()}
    expected = {}
    for k, i, _ in rows:
        expected.setdefault(k, i)
    assert got == expected


def test_same_file_names_in_sub_folders_do_not_tie(spark):
    import tempfile

    from shelfwise.sources.raw import read_raw_parquet
    from shelfwise.sources.schemas import PURCHASES

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day, qty in (("1", 1), ("2", 2)):
        rows = [tuple(sale("T1", qty=qty).get(f.name) for f in PURCHASES.fields)]
        spark.createDataFrame(rows, PURCHASES).coalesce(1).write.parquet(f"{root}/day={day}")
    raw = read_raw_parquet(spark, root, "purchases")
    assert raw.select("_file").distinct().count() == 2
    assert [r.quantity for r in deduplicate_purchases(raw).collect()] == [1]
