"""Figures for running the stores: stock cover, busy hours and days out of line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import WEEKDAYS, day_name
from shelfwise.functions.money import MONEY, money
from shelfwise.operators.transform import dimension


def stock_cover(transactions: DataFrame, products: DataFrame, as_of: str = "2024-12-31", days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at its rate of sale over the ``days`` that end on ``as_of``."""
    recent = transactions.filter(F.col("transaction_date").between(F.date_sub(F.lit(as_of).cast("date"), days - 1), as_of))
    sold = recent.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    stock = dimension(products, "product_id", ["stock_quantity"]).join(sold, "product_id", "left")
    units = F.coalesce("units_sold", F.lit(0).cast("long"))
    cover = F.when(units > 0, money(F.col("stock_quantity").cast("decimal(18,0)") * days / units.cast("decimal(18,0)")))
    return stock.select("product_id", "stock_quantity", units.alias("units_sold"), cover.alias("days_of_cover"))


def basket_timing(transactions: DataFrame) -> DataFrame:
    """Transactions and revenue per weekday and hour, by the stores' own clocks, Monday first."""
    at = F.col("transaction_datetime")
    hours = transactions.filter(at.isNotNull()).groupBy(day_name("transaction_date").alias("day_of_week"), F.hour(at).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("total_amount").cast(MONEY).alias("revenue"))
    return hours.orderBy(F.array_position(F.array(*map(F.lit, WEEKDAYS)), F.col("day_of_week")), "hour")


def median(values: str) -> Column:
    """The median of an array of decimals, exact: with an even number the mean of the middle two."""
    return F.expr(f"(get(array_sort({values}), (size({values}) - 1) div 2) + get(array_sort({values}), size({values}) div 2)) / 2") \
        .cast("decimal(24,4)")


def unusual_store_days(transactions: DataFrame, days: int = 28, min_days: int = 7, limit: int = 5) -> DataFrame:
    """Store days whose revenue is compared with the median of the ``days`` calendar days before.

    Days without sales are left out, and older ones do not take their place. A
    day is unusual when it is more than ``limit`` times the spread (the median
    distance from the median) away.
    """
    daily = transactions.filter("transaction_date is not null and store_id is not null") \
        .groupBy("store_id", F.col("transaction_date").alias("sale_date")).agg(F.sum("total_amount").cast(MONEY).alias("revenue"))
    before = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date")).rangeBetween(-days, -1)
    seen = daily.withColumn("level", F.collect_list("revenue").over(before)).filter(F.size("level") >= min_days)
    expected = seen.withColumn("expected", median("level"))
    spread = expected.withColumn("away", F.expr("transform(level, x -> abs(x - expected))")).withColumn("spread", median("away"))
    return spread.select("store_id", "sale_date", "revenue", money(F.col("expected")).alias("expected"),
                         money(F.col("spread")).alias("spread"),
                         (F.abs(F.col("revenue") - F.col("expected")) > limit * F.col("spread")).alias("unusual"))


def _reference_sql() -> tuple[str, str, str]:
    from shelfwise.operators.transform import LOADED_TABLES_SQL

    cover = LOADED_TABLES_SQL + """,
s AS (SELECT product_id, sum(quantity)::BIGINT AS n FROM tx
      WHERE transaction_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY product_id)
SELECT p.product_id, p.stock_quantity, coalesce(n, 0) AS units_sold, CASE WHEN n > 0 THEN
  (((p.stock_quantity::HUGEINT * 90 * 200 + n) // (2 * n))::DECIMAL(38,0) / 100)::DECIMAL(18,2) END AS days_of_cover
FROM prod p LEFT JOIN s USING (product_id)"""
    timing = LOADED_TABLES_SQL + """
SELECT day_of_week, hour(transaction_datetime)::INT AS hour, count(*) AS transaction_count, sum(total_amount)::DECIMAL(18,2) AS revenue
FROM tx WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2, isodow(transaction_date) ORDER BY isodow(transaction_date), 2"""
    unusual = LOADED_TABLES_SQL + """,
d AS (SELECT store_id, transaction_date AS day, sum(total_amount)::DECIMAL(18,2) AS r FROM tx
      WHERE transaction_date IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2),
w AS (SELECT a.store_id, a.day, a.r, list_sort(list((b.r * 100)::BIGINT)) AS l FROM d a JOIN d b
      ON a.store_id = b.store_id AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY ALL HAVING count(*) >= 7),
e AS (SELECT *, l[(len(l) + 1) // 2] + l[len(l) // 2 + 1] AS m FROM w),
f AS (SELECT *, list_sort(list_transform(l, lambda x: abs(2 * x - m))) AS a FROM e),
g AS (SELECT *, a[(len(a) + 1) // 2] + a[len(a) // 2 + 1] AS s FROM f)
SELECT store_id, day AS sale_date, r AS revenue,
  (sign(m) * ((abs(m) + 1) // 2)::DECIMAL(18,0) / 100)::DECIMAL(18,2) AS expected,
  (((s + 2) // 4)::DECIMAL(18,0) / 100)::DECIMAL(18,2) AS spread, 2 * abs(2 * (r * 100)::BIGINT - m) > 5 * s AS unusual FROM g"""
    return cover, timing, unusual


# Reference SQL (DuckDB) for tests.
STOCK_COVER_SQL, BASKET_TIMING_SQL, UNUSUAL_STORE_DAYS_SQL = _reference_sql()
