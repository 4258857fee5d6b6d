"""Distinct customers over any span of dates, from a stored summary instead of the sales.

The summary holds a sketch of the customers for each day and category. Sketches
merge, so a customer who buys on many days of a span counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch: the standard error is about 1.04 / sqrt(2 ** 14), 0.8 %.
SKETCH_BITS = 14


def daily_customers(fact: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """The summary: ``sale_date``, ``category`` (null for unknown products) and a sketch of the customers."""
    return fact.filter("transaction_date is not null and customer_id is not null") \
        .groupBy(F.col("transaction_date").alias("sale_date"), "category") \
        .agg(F.hll_sketch_agg("customer_id", sketch_bits).alias("customers"))


def month_spans(summary: DataFrame) -> DataFrame:
    """Every run of whole calendar months between the first and the last one with sales."""
    months = summary.agg(F.expr("sequence(trunc(min(sale_date), 'MM'), trunc(max(sale_date), 'MM'), interval 1 month)").alias("months"))
    return months.select(F.explode("months").alias("from_date"), "months") \
        .select("from_date", F.explode(F.expr("filter(months, m -> m >= from_date)")).alias("last")) \
        .select("from_date", F.last_day("last").alias("to_date"))


def customer_reach(summary: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Estimated distinct customers per span (from_date, to_date, both included) and category.

    Whole months inside a span are merged once for all spans, so a long span
    reads a sketch a month and only its odd days one by one. Every category of the
    summary has a row in each span.
    """
    spans = month_spans(summary) if spans is None else spans.select("from_date", "to_date").distinct()
    merged = F.hll_union_agg("customers").alias("customers")
    months = summary.groupBy(F.trunc("sale_date", "MM").alias("start"), "category").agg(merged).withColumn("whole", F.lit(True))
    pieces = summary.select(F.col("sale_date").alias("start"), "category", "customers", F.lit(False).alias("whole")).unionByName(months)

    # Days of a span, those of whole months inside it replaced by their first day.
    day = F.explode(F.sequence("from_date", "to_date"))
    inside = (F.trunc("day", "MM") >= F.col("from_date")) & (F.last_day("day") <= F.col("to_date"))
    wanted = spans.filter("from_date <= to_date").withColumn("day", day).withColumn("whole", inside) \
        .filter("not whole or day = trunc(day, 'MM')").withColumnRenamed("day", "start")
    found = wanted.join(pieces, ["start", "whole"]).groupBy("from_date", "to_date", "category").agg(merged)
    total = found.groupBy("from_date", "to_date").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("total"))

    grid = spans.join(F.broadcast(summary.select("category").distinct()))  # as many rows as the catalogue has categories
    same = "g.from_date = f.from_date and g.to_date = f.to_date"
    rows = grid.alias("g").join(found.alias("f"), F.expr(f"{same} and g.category <=> f.category"), "left") \
        .select("g.*", F.hll_sketch_estimate("f.customers").alias("customers"))
    return rows.join(total, ["from_date", "to_date"], "left").select(
        "from_date", "to_date", "category", F.coalesce("customers", F.lit(0).cast("long")).alias("approx_customers"),
        F.coalesce("total", F.lit(0).cast("long")).alias("approx_customers_total"))
