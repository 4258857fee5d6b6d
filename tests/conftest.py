"""Shared fixtures: one local Spark session and DuckDB views of the sample tables.

The sample tables live under ``$TEST_DATA_DIR/sf0.01`` (and sf0.001, sf0.1).
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("purchases", "customers", "products", "stores")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


def norm(v):
    """Comparable form of a cell: decimals and ints compare as exact numbers."""
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, Decimal)):
        return Decimal(v).normalize() + 0
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = rows_of(actual), rows_of(expected)
    if not ordered:
        def key(r):
            return tuple((x is None, str(type(x)), str(x)) for x in r)
        a, e = sorted(a, key=key), sorted(e, key=key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"


def raw_frame(spark, table: str, rows: list[dict], file: str = "part-0.parquet"):
    """A raw table built from dicts (missing columns are null), in arrival order."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from shelfwise.sources.schemas import RAW_SCHEMAS

    schema = RAW_SCHEMAS[table]
    values = [tuple(r.get(f.name) for f in schema.fields) + (file, i) for i, r in enumerate(rows)]
    full = StructType(schema.fields + [StructField("_file", StringType()),
                                       StructField("_row", LongType())])
    return spark.createDataFrame(values, full)

def sale(tid, date="2023-01-15", customer="C1", product="P1", store="S1", qty=1,
         price="10.00", pct=0, payment="Cash", time="10:00:00", total=None):
    """One priced purchase row (amounts computed exactly as the feed does)."""
    from decimal import ROUND_HALF_UP
    from decimal import Decimal as D

    def r2(x):
        return x.quantize(D("0.01"), rounding=ROUND_HALF_UP)

    p = D(price)
    gross = r2(p * qty)
    disc = r2(gross * pct / 100)
    net = gross - disc
    tax = r2(net * D("0.08"))
    return {"transaction_id": tid, "transaction_date": date, "transaction_time": time,
            "customer_id": customer, "product_id": product, "store_id": store, "quantity": qty,
            "unit_price": p, "gross_amount": gross, "discount_percentage": pct,
            "discount_amount": disc, "net_amount": net, "tax_amount": tax,
            "total_amount": D(total) if total is not None else net + tax,
            "payment_method": payment}


def product(pid, price="10.00", cost="6.00", category="Toys", brand="B1"):
    from decimal import Decimal as D

    return {"product_id": pid, "product_name": f"{pid} name", "category": category,
            "subcategory": f"{category} - Type 1", "brand": brand, "unit_price": D(price),
            "cost_price": D(cost) if cost is not None else None, "stock_quantity": 5,
            "supplier": "Sup"}
