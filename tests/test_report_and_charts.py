"""The report and the chart data against the individual queries they combine."""

from __future__ import annotations

from decimal import Decimal

import pytest

from conftest import data_dir
from shelfwise.operators import analytics as A
from shelfwise.operators import charts as C
from shelfwise.operators import rfm as R
from shelfwise.plans.report import analytics_report, chart_datasets
from shelfwise.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.open(spark, data_dir("sf0.001"))


def test_chart_data_equals_each_chart_query(wh):
    points = {}
    for r in chart_datasets(wh).collect():
        points.setdefault(r.chart, {})[(r.label, r.series)] = r.value
    tx, fact = wh.transactions, wh.fact_sales
    segments = R.rfm_segments(R.rfm_scores(R.rfm_metrics(tx)))
    expected = {
        "revenue_trend": (C.revenue_trend(tx), "month", ["revenue", "profit"]),
        "top_categories": (C.top_categories(fact), "category", ["revenue"]),
        "region_distribution": (C.region_distribution(fact), "region",
                                ["revenue", "transactions", "revenue_share_pct"]),
        "segment_counts": (C.segment_counts(segments), "segment", ["customer_count"]),
        "revenue_heatmap": (C.revenue_heatmap(tx), "month", ["y2022", "y2023", "y2024"]),
        "top_product_revenue": (C.top_product_revenue(tx, wh.products), "product_short",
                                ["revenue"]),
        "weekday_profile": (C.weekday_profile(tx), "day_of_week",
                            ["transaction_count", "avg_transaction_value"]),
        "payment_mix": (C.payment_mix(tx), "payment_method",
                        ["transaction_count", "revenue", "count_share_pct"]),
    }
    assert set(points) == set(expected)
    for chart, (df, label, series) in expected.items():
        want = {}
        for row in df.collect():
            for s in series:
                value = row[s]
                key = None if row[label] is None else str(row[label])
                want[(key, s)] = None if value is None else Decimal(value)
        assert points[chart] == want, chart


def test_report_has_every_section_and_row(wh):
    lines = analytics_report(wh).collect()
    sections = {}
    for r in lines:
        sections.setdefault(r.section_no, []).append(r)
    assert sorted(sections) == list(range(1, 8))
    tx, fact = wh.transactions, wh.fact_sales
    sizes = {
        1: 1, 2: A.yoy_growth(tx).count(), 3: A.top_products(tx, wh.products).count(),
        4: A.category_performance(fact).count(),
        5: R.rfm_summary(R.rfm_segments(R.rfm_scores(R.rfm_metrics(tx)))).count(),
        6: A.regional_performance(fact).count(), 7: A.seasonality(tx).count(),
    }
    for no, rows in sections.items():
        assert [r.line_no for r in rows] == list(range(0, sizes[no] + 1))
    top = [r.text for r in sections[3] if r.line_no == 1][0]
    first = A.top_products(tx, wh.products).first()
    assert top.startswith(f"1  {first.product_id}")
