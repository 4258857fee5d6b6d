"""Report, RFM and warehouse rules on small hand-made tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D
from itertools import product as triples

import pytest

from conftest import product, raw_frame, sale
from shelfwise.operators import analytics as A
from shelfwise.operators import exports as B
from shelfwise.operators import measures as M
from shelfwise.operators import quality as Q
from shelfwise.operators import rfm as R
from shelfwise.operators import transform as T


def loaded(spark, rows, prods=None):
    prods = prods or [product("P1")]
    return T.clean_transactions(raw_frame(spark, "purchases", rows),
                                raw_frame(spark, "products", prods))


def test_segments_over_all_score_triples(spark):
    scores = spark.createDataFrame(list(triples(range(1, 6), repeat=3)),
                                   "r_score int, f_score int, m_score int")
    counts = dict(R.rfm_segments(scores).groupBy("segment").count().collect())
    assert counts == {"Champions": 8, "Loyal Customers": 37, "Promising": 20, "At Risk": 30,
                      "Lost": 20, "Regular": 10}


def test_recency_from_first_or_last_purchase(spark):
    tx = loaded(spark, [sale("A", date="2022-01-01"), sale("B", date="2024-12-30"),
                        sale("C", date="2023-05-05", customer=None)])
    first = {r.customer_id: r for r in R.rfm_metrics(tx).collect()}
    last = {r.customer_id: r for r in R.rfm_metrics(tx, recency="last").collect()}
    assert first["C1"].recency_days == 1095 and last["C1"].recency_days == 1
    assert first["C1"].frequency == 2 and None in first


def test_overall_performance_grains(spark):
    tx = loaded(spark, [sale("A", date="2022-01-10"), sale("B", date="2023-01-10")])
    assert A.overall_performance(tx).first().total_customers == 1
    assert A.overall_performance(tx, "year_month").first().total_customers == 2


def test_yoy_is_a_calendar_match(spark):
    rows = [sale("A", date="2022-03-01", price="100.00", total="100.00"),
            sale("B", date="2023-03-01", price="150.00", total="150.00"),
            sale("C", date="2023-04-01", price="80.00", total="80.00")]
    out = A.yoy_growth(loaded(spark, rows)).collect()
    assert [(r.year_month, r.yoy_growth_pct, r.revenue_change) for r in out] == \
        [("2023-03", D("50.00"), D("50.00"))]


def test_seasonality_truncates_the_mean_count(spark):
    rows = [sale(f"A{i}", date="2022-01-05") for i in range(3)] + \
           [sale(f"B{i}", date="2023-01-05") for i in range(4)]
    assert A.seasonality(loaded(spark, rows)).first().avg_monthly_transactions == 3


def test_units_sold_counts_transactions_and_units_sum_quantity(spark):
    rows = [sale("A", qty=4)]
    prods = [product("P1")]
    tx = loaded(spark, rows, prods)
    assert A.top_products(tx, T.dimension(raw_frame(spark, "products", prods), "product_id")
                          ).first().units_sold == 1
    fact = T.fact_sales(raw_frame(spark, "purchases", rows), raw_frame(spark, "customers", []),
                        raw_frame(spark, "products", prods), raw_frame(spark, "stores", []))
    assert B.subcategory_performance(fact).first().total_units_sold == 4


def test_orphans_and_non_buyers(spark):
    rows = [sale("A", product="PX"), sale("B", customer=None)]
    purchases = raw_frame(spark, "purchases", rows)
    customers = raw_frame(spark, "customers", [
        {"customer_id": "C1", "city": "X", "state": "AA", "registration_date": "2022-01-01"},
        {"customer_id": "C9", "city": "Y", "state": "BB", "registration_date": "2022-02-30"}])
    products = raw_frame(spark, "products", [product("P1")])
    stores = raw_frame(spark, "stores", [])
    tx = T.clean_transactions(purchases, products)
    a = {r.transaction_id: r for r in tx.collect()}
    assert a["A"].profit is None
    top = A.top_products(tx, T.dimension(products, "product_id")).collect()
    assert [r.product_id for r in top] == ["P1"]
    fact = T.fact_sales(purchases, customers, products, stores)
    assert {r.category for r in A.category_performance(fact).collect()} == {None, "Toys"}
    life = {r.customer_id for r in T.customer_lifetime(tx).collect()}
    assert life == {"C1"}
    cust = {r.customer_id: r for r in T.enrich_customers(customers, tx).collect()}
    assert cust["C9"].total_purchases == 0 and cust["C9"].lifetime_value == D("0.00")
    assert cust["C9"].first_purchase is None and cust["C9"].registration_date is None
    refs = dict(Q.referential_integrity(purchases, {"customers": customers, "products": products,
                                                    "stores": stores}).collect())
    assert refs == {"customer": 1, "product": 1, "store": 2}


def test_margin_on_net_is_zero_when_net_is_zero(spark):
    rows = [sale("Z", price="5.00", pct=100)]
    prods = [product("P1", "5.00", "3.00")]
    fact = T.fact_sales(raw_frame(spark, "purchases", rows), raw_frame(spark, "customers", []),
                        raw_frame(spark, "products", prods), raw_frame(spark, "stores", []))
    assert M.sales_measures(fact, []).first().profit_margin_pct == D("0.00")


def test_duplicate_count_and_date_dimension(spark):
    rows = [sale("A", date="2022-01-01"), sale("A", date="2022-01-01", qty=3),
            sale("B", date="2022-01-01")]
    df = raw_frame(spark, "purchases", rows)
    dup = Q.duplicate_count(df).first()
    assert (dup.rows_before, dup.rows_after, dup.rows_removed) == (3, 2, 1)
    d = B.date_dimension(loaded(spark, rows)).first()
    assert (d.date, d.year, d.quarter, d.month, d.month_name, d.day_of_week, d.week_of_year,
            d.quarter_name, d.day_type) == (date(2022, 1, 1), 2022, 1, 1, "January", "Saturday",
                                            52, "Q1", "Weekend")


def test_kpi_yoy_compares_with_previous_year(spark):
    rows = [sale("A", date="2023-05-01", price="100.00", total="100.00"),
            sale("B", date="2024-05-01", price="150.00", total="150.00")]
    out = {r.kpi_name: r for r in M.kpi_yoy(loaded(spark, rows)).collect()}
    assert out["Total Revenue"].current_value == D("150.00")
    assert out["Total Revenue"].change_pct == D("50.0")
    assert out["Transactions"].previous_value == D("1.00")


@pytest.mark.parametrize("strict", [True, False])
def test_parse_dates_strict_mode(spark, strict):
    tables = {
        "purchases": raw_frame(spark, "purchases", [sale("A", date="2023-02-30")]),
        "customers": raw_frame(spark, "customers", [{"customer_id": "C1",
                                                     "registration_date": "2022-01-01"}]),
        "stores": raw_frame(spark, "stores", [{"store_id": "S1", "opening_date": None}]),
    }
    out = Q.parse_dates(tables, strict=strict)
    if strict:
        with pytest.raises(Exception, match="unparseable"):
            out.collect()
    else:
        got = {(r.table_name, r.id): r.parsed_date for r in out.collect()}
        assert got == {("Transactions", "A"): None, ("Customers", "C1"): date(2022, 1, 1),
                       ("Stores", "S1"): None}
