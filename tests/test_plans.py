"""Physical-plan properties that matter at scale: no Python in the hot path,
scans pruned to the columns a query needs, filters pushed to the scan, and
no single-partition exchange except over one-row or already-aggregated data."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from shelfwise import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [
    jobs.clean_transactions, jobs.fact_sales, jobs.category_performance,
    jobs.overall_performance, jobs.yoy_growth, jobs.top_products, jobs.regional_performance,
    jobs.seasonality, jobs.rfm_scores, jobs.customer_profile, jobs.monthly_summary,
    jobs.kpi_summary, jobs.raw_ingest_check, jobs.payment_mix, jobs.sales_by_geography,
    jobs.approx_monthly_customers, jobs.approx_rfm_scores, jobs.sample_foreign_key,
    jobs.monthly_revenue_forecast,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.category_performance(spark, data_dir("sf0.001")))
    purchases = [line for line in plan.splitlines()
                 if "ReadSchema" in line and "transaction_id" in line]
    assert purchases
    for line in purchases:
        for unused in ("transaction_time", "payment_method", "gross_amount", "tax_amount"):
            assert unused not in line


def test_null_id_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.clean_transactions(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan


def test_exact_quintiles_never_use_one_partition(spark):
    plan = plan_of(jobs.rfm_scores(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


def test_first_row_per_id_limits_before_the_shuffle(spark):
    plan = plan_of(jobs.clean_transactions(spark, data_dir("sf0.001")))
    body = plan.split("\n\n")[0]
    assert body.count("WindowGroupLimit") >= 2


def test_unused_dimension_joins_are_removed(spark):
    plan = plan_of(jobs.category_performance(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(scans) == 2
    assert not any("customer_segment" in s or "store_name" in s or "region" in s for s in scans)


def test_orphans_are_counted_in_one_pass(spark):
    plan = plan_of(jobs.referential_integrity(spark, data_dir("sf0.001")))
    assert len([line for line in plan.splitlines() if "ReadSchema" in line and "transaction_id" in line]) == 1
