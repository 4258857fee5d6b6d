"""Duplicate customers, histories of the masters and pseudonymised extracts on small made-up tables."""

from __future__ import annotations

import hashlib
import hmac
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import product, raw_frame, sale
from shelfwise.operators.transform import clean_transactions, load_customers
from shelfwise.plans import history, pseudonyms


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def mistyped(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "é", "b", " "]) + text[at + rng.randrange(2):]
    return text


@pytest.fixture
def many_partitions(spark):
    """Small tables keep all their partitions, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_versions_follow_changes_of_a_much_exported_id(spark, many_partitions):
    """One store makes up most exports, so that its versions span several blocks."""
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        store = "S0" if i % 4 else f"S{rng.randrange(1, 40)}"
        rows.append({"store_id": store, "store_name": rng.choice(["Mall", "mall", "Mall ", None]) if i % 5 == 0 else "Mall",
                     "region": "North" if rng.random() < 0.9 else None, "store_size_sqft": 5000})
    rows.append({"store_name": "No id"})
    found = history.dimension_versions(raw_frame(spark, "stores", rows), "store_id").collect()

    versions: dict[str, list] = {}
    for row in rows[:-1]:
        known, now = versions.setdefault(row["store_id"], []), (row["store_name"], row["region"])
        if not known or known[-1][0] != now:
            changed = [] if not known else [c for c, old, new in zip(("store_name", "region"), known[-1][0], now) if old != new]
            known.append((now, changed))
    expected = {(s, n): (now, changed, n == len(known)) for s, known in versions.items() for n, (now, changed) in enumerate(known, 1)}
    assert len(found) == len(expected)
    assert {(r.store_id, r.version): ((r.store_name, r.region), r.changed_columns, r.is_current) for r in found} == expected


def test_history_is_replaced(spark, tmp_path):
    masters = {"customers": raw_frame(spark, "customers", [{"customer_id": "C1", "city": "A"}, {"customer_id": "C1", "city": "B"}]),
               "products": raw_frame(spark, "products", [product("P1"), product("P1"), product("P1", price="11.00")]),
               "stores": raw_frame(spark, "stores", [])}
    for _ in range(2):
        changes = history.write_history(masters, str(tmp_path)).orderBy("table_name", "version").collect()
        assert [tuple(r) for r in changes] == [
            ("Customers", "C1", 1, False, []), ("Customers", "C1", 2, True, ["city"]),
            ("Products", "P1", 1, False, []), ("Products", "P1", 2, True, ["unit_price"])]
        products = history.read_history(spark, str(tmp_path), "products")
        assert [r.unit_price for r in products.orderBy("version").collect()] == [Decimal("10.00"), Decimal("11.00")]
        assert history.read_history(spark, str(tmp_path), "stores").count() == 0


@pytest.mark.parametrize("secret", ["s", "long " * 30])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    ids = spark.createDataFrame([("C1",), ("",), (None,)], "customer_id string")
    found = dict(ids.select("customer_id", pseudonyms.pseudonym(F.col("customer_id"), secret)).collect())
    assert found == {i: i if i is None else hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() for i in ("C1", "", None)}
    with pytest.raises(ValueError):
        pseudonyms.pseudonym(F.col("customer_id"), "")


def test_rare_customers_are_hidden_and_sales_still_join(spark, tmp_path):
    people = [("C1", "OH", "Gold"), ("C2", "OH", "Gold"), ("C3", "OH", None), ("C4", "OH", None), ("C5", "UT", "Gold")]
    customers = load_customers(raw_frame(spark, "customers", [
        {"customer_id": c, "state": s, "customer_segment": g, "email": "made@up.test"} for c, s, g in people]))
    sales = clean_transactions(
        raw_frame(spark, "purchases", [sale("T1", customer="C1"), sale("T2", customer="C5"), sale("T3", customer=None),
                                       sale("T4", customer="gone"), sale("T5", customer="C1", qty=2)]),
        raw_frame(spark, "products", [product("P1")]))
    for _ in range(2):
        pseudonyms.write_pseudonymised(customers, sales, str(tmp_path), "secret", k=2)
        published, sold = pseudonyms.read_pseudonymised(spark, str(tmp_path))
        assert published.columns == ["customer_key", "state", "customer_segment"] and published.count() == 5
        assert "customer_id" not in sold.columns and sold.count() == 5 and sold.filter("customer_key is null").count() == 1
        groups = {tuple(r)[:2]: tuple(r)[2:] for r in pseudonyms.group_sales(published, sold).collect()}
        assert groups == {("OH", "Gold"): (2, 2, Decimal("32.40")), ("OH", None): (2, 0, Decimal("0.00")),
                          (None, None): (1, 1, Decimal("10.80"))}
