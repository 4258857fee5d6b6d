"""Exact pricing, profit and calendar rules on hand-computed rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from conftest import product, raw_frame, sale
from shelfwise.functions.calendar import parse_date, parse_date_strict
from shelfwise.operators import transform as T

# price, qty, pct, cost -> gross, discount, net, tax, total, profit, margin
CASES = [
    ("19.99", 3, 15, "11.99", "59.97", "9.00", "50.97", "4.08", "55.05", "15.00", "29.43"),
    ("10.10", 1, 5, "6.06", "10.10", "0.51", "9.59", "0.77", "10.36", "3.53", "36.81"),
    ("500.00", 10, 0, "300.00", "5000.00", "0.00", "5000.00", "400.00", "5400.00", "2000.00",
     "40.00"),
    ("5.00", 1, 100, "3.00", "5.00", "5.00", "0.00", "0.00", "0.00", "-3.00", None),
]


def test_price_lines_recompute_exactly(spark):
    rows = [sale(f"T{i}", price=c[0], qty=c[1], pct=c[2]) for i, c in enumerate(CASES)]
    rows.append(sale("TR", price="19.99", qty=-3, pct=15))  # a refund mirrors the sale
    rows.append(sale("TX", price="19.99", qty=3, pct=15, total="55.10"))  # stored total is off
    out = {r.transaction_id: r for r in T.price_lines(raw_frame(spark, "purchases", rows)).collect()}
    for i, c in enumerate(CASES):
        r = out[f"T{i}"]
        assert [r.gross_amount, r.discount_amount, r.net_amount, r.tax_amount, r.total_amount] == \
            [D(x) for x in c[4:9]]
        assert r.amounts_match
    refund = out["TR"]
    assert [refund.gross_amount, refund.discount_amount, refund.net_amount, refund.tax_amount,
            refund.total_amount] == [-D(x) for x in CASES[0][4:9]]
    assert not out["TX"].amounts_match


def test_profit_and_margin(spark):
    rows = [sale(f"T{i}", product=f"P{i}", price=c[0], qty=c[1], pct=c[2])
            for i, c in enumerate(CASES)]
    rows.append(sale("TU", product="UNKNOWN"))
    rows.append(sale("TN", product="PNULL"))
    prods = [product(f"P{i}", c[0], c[3]) for i, c in enumerate(CASES)]
    prods.append(product("PNULL", cost=None))
    out = {r.transaction_id: r for r in T.add_profit(
        raw_frame(spark, "purchases", rows), raw_frame(spark, "products", prods)).collect()}
    for i, c in enumerate(CASES):
        r = out[f"T{i}"]
        assert r.profit == D(c[9])
        assert r.profit_margin == (D(c[10]) if c[10] else None)
    for tid in ("TU", "TN"):
        assert out[tid].cost_price is None and out[tid].profit is None
        assert out[tid].profit_margin is None


@pytest.mark.parametrize("text,expected", [
    ("2022-01-01", date(2022, 1, 1)), ("2024-02-29", date(2024, 2, 29)),
    ("2023-02-30", None), ("2024-6-7", None), ("2023/03/05", None), ("N/A", None), ("", None),
    (" 2023-01-01", None), (None, None),
])
def test_date_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_date("d")).first()[0] == expected


def test_strict_parsing_fails_on_bad_value(spark):
    df = spark.createDataFrame([("2023-01-01",), (None,), ("2023-02-30",)], "d string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(parse_date_strict("d")).collect()
    assert df.limit(2).select(parse_date_strict("d")).count() == 2


def test_calendar_columns(spark):
    rows = [sale("A", date="2022-01-01", time="23:59:59"), sale("B", date="2024-12-30"),
            sale("C", date="bad"), sale("D", date="2023-06-15", time="24:00:00")]
    out = {r.transaction_id: r for r in T.add_calendar(raw_frame(spark, "purchases", rows)).collect()}
    a = out["A"]
    assert (a.year, a.month, a.quarter, a.day_of_week, a.week_of_year) == (2022, 1, 1, "Saturday", 52)
    assert str(a.transaction_datetime) == "2022-01-01 23:59:59"
    assert (out["B"].year, out["B"].week_of_year) == (2024, 1)
    assert out["C"].sale_date is None and out["C"].year is None
    assert out["D"].sale_date == date(2023, 6, 15) and out["D"].transaction_datetime is None


def test_empty_input_gives_empty_groups_and_null_sums(spark):
    from shelfwise.operators import analytics, exports, quality

    empty = raw_frame(spark, "purchases", [])
    tx = T.clean_transactions(empty, raw_frame(spark, "products", []))
    assert tx.count() == 0
    assert exports.monthly_summary(tx).count() == 0
    prof = quality.transaction_profile(tx).first()
    assert prof.unique_customers == 0 and prof.total_revenue is None
    assert quality.duplicate_count(empty).first().rows_before == 0
    assert analytics.overall_performance(tx).first().total_revenue is None


def test_add_timestamp_on_text_or_parsed_dates(spark):
    rows = [sale("A", date="2023-03-04", time="07:08:09"), sale("B", date="2023-03-04", time=None)]
    df = raw_frame(spark, "purchases", rows)
    out = {r.transaction_id: r.transaction_datetime for r in T.add_timestamp(df).collect()}
    assert str(out["A"]) == "2023-03-04 07:08:09" and out["B"] is None
    parsed = df.withColumn("transaction_date", parse_date("transaction_date"))
    assert T.add_timestamp(parsed).filter("transaction_datetime IS NOT NULL").count() == 1
