"""The executive report and the chart data, each produced in one run.

Both are long tables built in Spark: the report is one line of text per
result row of each of its seven sections; the chart data is one
(chart, label, series, value) row per plotted point of the eight charts.
The sections are small aggregates, so ordering their rows is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import analytics as A
from shelfwise.operators import charts as C
from shelfwise.operators import rfm as R
from shelfwise.plans.warehouse import Warehouse

VALUE = "decimal(20,2)"


def _numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    return df.withColumn("line_no", F.row_number().over(Window.orderBy(*order)))


def _text(*parts: Column) -> Column:
    return F.concat_ws("  ", *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts])


def analytics_report(wh: Warehouse) -> DataFrame:
    """Seven report sections as (section_no, section, line_no, text) rows."""
    tx, fact = wh.transactions, wh.fact_sales
    segments = R.rfm_segments(R.rfm_scores(R.rfm_metrics(tx)))
    sections = [
        ("Overall performance", A.overall_performance(tx).withColumn("_o", F.lit(1)),
         ["_o"], ["total_txn", "total_customers", "total_revenue", "total_profit",
                  "avg_txn_value", "avg_margin"]),
        ("Year-over-year growth", A.yoy_growth(tx), [F.desc("year_month")],
         ["year_month", "current_revenue", "prev_year_revenue", "yoy_growth_pct",
          "revenue_change"]),
        ("Top products", A.top_products(tx, wh.products), ["revenue_rank"],
         ["revenue_rank", "product_id", "product_name", "units_sold", "total_revenue",
          "total_profit", "avg_margin_pct"]),
        ("Category performance", A.category_performance(fact),
         [F.desc("revenue"), F.asc("category")],
         ["category", "total_transactions", "revenue", "profit", "revenue_share_pct",
          "avg_margin_pct"]),
        ("Customer segments (RFM)", R.rfm_summary(segments),
         [F.desc("total_segment_value"), F.asc("segment")],
         ["segment", "customer_count", "avg_lifetime_value", "total_segment_value"]),
        ("Regional performance", A.regional_performance(fact),
         [F.desc("total_revenue"), F.asc("region")],
         ["region", "num_stores", "total_transactions", "total_revenue", "total_profit",
          "avg_transaction_value", "profit_margin_pct"]),
        ("Seasonality", A.seasonality(tx), ["month"],
         ["month_name", "avg_monthly_revenue", "avg_monthly_transactions"]),
    ]
    parts = []
    for no, (title, df, order, cols) in enumerate(sections, start=1):
        lines = _numbered(df, [F.col(o) if isinstance(o, str) else o for o in order]).select(
            F.lit(no).alias("section_no"), F.lit(title).alias("section"), "line_no",
            _text(*[F.col(c) for c in cols]).alias("text"))
        header = df.sparkSession.range(1).select(
            F.lit(no).alias("section_no"), F.lit(title).alias("section"),
            F.lit(0).alias("line_no"), F.lit("  ".join(cols)).alias("text"))
        parts += [header, lines]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("section_no", "line_no")


def _points(chart: str, df: DataFrame, label: Column, series: dict[str, str]) -> DataFrame:
    long = df.select(label.cast("string").alias("label"),
                     *[F.col(c).cast(VALUE).alias(s) for s, c in series.items()])
    return long.unpivot(["label"], list(series), "series", "value").select(
        F.lit(chart).alias("chart"), "label", "series", "value")


def chart_datasets(wh: Warehouse) -> DataFrame:
    """The eight charts' data as (chart, label, series, value) rows."""
    tx, fact = wh.transactions, wh.fact_sales
    segments = R.rfm_segments(R.rfm_scores(R.rfm_metrics(tx)))
    heat = C.revenue_heatmap(tx)
    parts = [
        _points("revenue_trend", C.revenue_trend(tx), F.col("month"),
                {"revenue": "revenue", "profit": "profit"}),
        _points("top_categories", C.top_categories(fact), F.col("category"),
                {"revenue": "revenue"}),
        _points("region_distribution", C.region_distribution(fact), F.col("region"),
                {"revenue": "revenue", "transactions": "transactions",
                 "revenue_share_pct": "revenue_share_pct"}),
        _points("segment_counts", C.segment_counts(segments), F.col("segment"),
                {"customer_count": "customer_count"}),
        _points("revenue_heatmap", heat, F.col("month"),
                {c: c for c in heat.columns if c != "month"}),
        _points("top_product_revenue", C.top_product_revenue(tx, wh.products),
                F.col("product_short"), {"revenue": "revenue"}),
        _points("weekday_profile", C.weekday_profile(tx), F.col("day_of_week"),
                {"transaction_count": "transaction_count",
                 "avg_transaction_value": "avg_transaction_value"}),
        _points("payment_mix", C.payment_mix(tx), F.col("payment_method"),
                {"transaction_count": "transaction_count", "revenue": "revenue",
                 "count_share_pct": "count_share_pct"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
