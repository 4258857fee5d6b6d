"""What jobs leave on disk, and rows told apart before they are moved."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from shelfwise.operators.dedup import first_of_new_keys
from shelfwise.operators.marks import marked
from shelfwise.plans.checkpoints import write_intermediate


def shuffle_files(spark) -> set[Path]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {path for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_written_intermediates_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = write_intermediate(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count(), "test")
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and counts.count() == 100


def test_marked_rows_hold_all_that_match(spark):
    keys = spark.range(0, 3000, 3).selectExpr("if(id = 0, null, id) as k")
    rows = marked(spark.range(3000).selectExpr("if(id = 0, null, id) as k"), keys, ["k"], bits=32)
    found = {r["k"] for r in rows.filter("marked").collect()}
    assert found >= {None, *range(3, 3000, 3)} and len(found) < 1150 and rows.count() == 3000
    assert marked(keys, keys.limit(0), ["k"]).filter("marked").count() == 0


def test_first_arrivals_of_new_keys(spark):
    rows = spark.createDataFrame([("a", "f", 2, "late"), ("a", "f", 1, "early"), ("b", "f", 3, "once"), ("c", "f", 4, "known"),
                                  ("d", "f", 6, "late"), ("d", "e", 9, "early")], "k string, _file string, _row long, v string")
    known = spark.createDataFrame([("c",), ("x",)], "k string")
    found = {(r["k"], r["v"]) for r in first_of_new_keys(rows, "k", known).collect()}
    assert found == {("a", "early"), ("b", "once"), ("d", "early")}
    assert first_of_new_keys(rows, "k").count() == 4 and first_of_new_keys(rows, "k", rows).count() == 0
