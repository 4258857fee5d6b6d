"""Totals that must reconcile, and results that must not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelfwise import jobs
from shelfwise.operators import analytics as A
from shelfwise.operators import charts as C
from shelfwise.operators import exports as B
from shelfwise.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.open(spark, data_dir("sf0.01")).materialized()


def test_breakdowns_add_up_to_the_kpi_total(wh):
    kpis = dict((r.kpi_name, r.kpi_value) for r in B.kpi_summary(wh.transactions).collect())
    total = kpis["Total Revenue"]
    assert wh.fact_sales.count() == wh.transactions.count()
    assert sum(r.revenue for r in A.category_performance(wh.fact_sales).collect()) - total <= \
        0.005 * 11
    regions = C.region_distribution(wh.fact_sales).collect()
    assert abs(sum(r.revenue for r in regions) - total) <= 0.005 * len(regions)
    payments = C.payment_mix(wh.transactions).collect()
    assert abs(sum(r.revenue for r in payments) - total) <= 0.005 * len(payments)
    assert sum(r.transaction_count for r in payments) == wh.transactions.count()
    undated = wh.transactions.filter(F.col("transaction_date").isNull()).agg(
        F.sum("total_amount")).first()[0] or 0
    months = C.revenue_trend(wh.transactions).collect()
    assert abs(sum(r.revenue for r in months) + undated - total) <= 0.005 * len(months)


def test_tile_sizes_differ_by_at_most_one(spark):
    scores = jobs.rfm_scores(spark, data_dir("sf0.01"))
    for col in ("r_score", "f_score", "m_score"):
        sizes = [r[1] for r in scores.groupBy(col).count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("job", [jobs.clean_transactions, jobs.rfm_scores, jobs.fact_sales,
                                 jobs.sample_foreign_key],
                         ids=lambda j: j.__name__)
def test_same_result_at_1_3_and_17_partitions(spark, job):
    results = []
    for n in ("1", "3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            df = job(spark, data_dir("sf0.001"))
            results.append(sorted(df.collect(), key=lambda r: [(x is None, str(x)) for x in r]))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
