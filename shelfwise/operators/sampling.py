"""Distributed sampling operators: key formats, popularity weights, weighted
foreign keys and seasonal thinning. All draws come from ``functions.draws``,
so every result is the same at any partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.draws import uniform, uniform_int, weighted_choice

LAWS = ("pareto", "zipf")
# Hashed attempts of the Zipf rejection sampler; each is accepted with
# probability above one half, so all failing has probability below 2^-64.
ZIPF_ATTEMPTS = 64


def format_key(number: Column, prefix: str, width: int) -> Column:
    """``prefix`` + number zero-padded to ``width`` digits; longer numbers are kept whole."""
    return F.format_string(f"{prefix}%0{width}d", number.cast("long"))


def format_keys(df: DataFrame, column: str, prefix: str, width: int) -> DataFrame:
    """Replace a 1-based number column by its formatted key (``CUST000042``)."""
    return df.withColumn(column, format_key(F.col(column), prefix, width))


def assign_weighted(df: DataFrame, key: str, column: str, choices, weights, seed: int = 42,
                    salt: str | None = None) -> DataFrame:
    """Add ``column``: one of ``choices`` per row, with probability proportional to
    ``weights``, drawn from a hash of (seed, salt, key)."""
    return df.withColumn(column, weighted_choice(seed, salt or column, list(choices),
                                                 list(weights), F.col(key)))


def assign_uniform(df: DataFrame, key: str, column: str, low: int, high: int, seed: int = 42,
                   salt: str | None = None) -> DataFrame:
    """Add ``column``: an integer uniform on [low, high), drawn from a hash of the key."""
    return df.withColumn(column, uniform_int(seed, salt or column, low, high, F.col(key)))


def pareto_draw(u: Column, shape: float) -> Column:
    """Pareto(shape) with minimum 1 by inversion: P(X > t) = t^-shape."""
    return F.pow(F.lit(1.0) - u, F.lit(-1.0 / shape))


def zipf_draw(seed: int, salt: str, key: Column, shape: float,
              attempts: int = ZIPF_ATTEMPTS) -> Column:
    """Zipf(shape) integer >= 1 by Devroye's rejection method, with hashed attempts."""
    a1 = shape - 1.0
    b = 2.0 ** a1

    def attempt(i: Column) -> Column:
        u = F.lit(1.0) - uniform(seed, f"{salt}-u", key, i)
        v = uniform(seed, f"{salt}-v", key, i)
        x = F.floor(F.pow(u, F.lit(-1.0 / a1)))
        t = F.pow(F.lit(1.0) + F.lit(1.0) / x, F.lit(a1))
        accept = v * x * (t - F.lit(1.0)) / F.lit(b - 1.0) <= t / F.lit(b)
        return F.struct(x.cast("double").alias("x"), accept.alias("ok"))

    tries = F.transform(F.sequence(F.lit(0), F.lit(attempts - 1)), attempt)
    accepted = F.filter(tries, lambda s: s["ok"])
    return F.coalesce(F.element_at(accepted, 1)["x"], F.element_at(tries, -1)["x"])


def popularity_weights(dim: DataFrame, key: str, law: str = "pareto", shape: float | None = None,
                       seed: int = 42) -> DataFrame:
    """One heavy-tailed draw per distinct id, normalised to weights that sum to one.

    ``pareto`` (default shape 2) draws P(raw > t) = t^-shape; ``zipf``
    (default shape 1.5) draws integers with P(k) proportional to k^-shape.
    The total is one aggregated number, the only value that reaches the driver.
    """
    if law not in LAWS:
        raise ValueError(f"law must be one of {LAWS}")
    shape = shape if shape is not None else (2.0 if law == "pareto" else 1.5)
    ids = dim.select(F.col(key).alias("id")).filter(F.col("id").isNotNull()).distinct()
    raw = (pareto_draw(uniform(seed, "pareto", F.col("id")), shape) if law == "pareto"
           else zipf_draw(seed, "zipf", F.col("id"), shape))
    drawn = ids.withColumn("raw", raw)
    # An exact decimal sum does not depend on the order rows are added in,
    # so the weights are bit-identical at any partitioning.
    total = drawn.agg(F.try_sum(F.col("raw").cast("decimal(38,10)"))).first()[0]
    total = float(total) if total else 1.0
    return drawn.withColumn("weight", F.col("raw") / F.lit(total))


# Hash buckets that lay the weighted keys out on the line. A fixed number,
# not the session's shuffle partitions, so the layout (and every draw) is
# the same under any configuration.
INTERVAL_BUCKETS = 1024


def cumulative_intervals(dim: DataFrame, key: str, weight: str,
                         buckets: int = INTERVAL_BUCKETS) -> tuple[DataFrame, int, int]:
    """Each positive integer weight as an interval [lo, hi) of a line of total length W.

    Rows are bucketed by a hash of the key; bucket totals (one number per
    bucket) give each bucket's offset, and a running sum inside each bucket
    gives the interval. Returns the intervals, W and the number of keys.
    """
    positive = dim.select(F.col(key).alias("_key"), F.col(weight).cast("long").alias("_w")) \
        .filter(F.col("_key").isNotNull() & (F.col("_w") > 0)) \
        .withColumn("_bucket", F.pmod(F.xxhash64("_key"), F.lit(buckets)).cast("int"))
    stats = {r[0]: (r[1], r[2]) for r in positive.groupBy("_bucket").agg(
        F.sum("_w"), F.count(F.lit(1))).collect()}
    offsets, running, keys = [], 0, 0
    for b in range(buckets):
        offsets.append(running)
        total, count = stats.get(b, (0, 0))
        running += int(total or 0)
        keys += int(count or 0)
    base = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_bucket") + 1)
    within = F.sum("_w").over(Window.partitionBy("_bucket").orderBy("_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    intervals = positive.withColumn("_hi", base + within).withColumn("_lo", F.col("_hi") - F.col("_w"))
    return intervals.select("_key", "_lo", "_hi"), running, keys


def sample_foreign_key(facts: DataFrame, row_key: str, dim: DataFrame, key: str, weight: str,
                       seed: int = 42, salt: str = "fk", out: str = "sampled_key",
                       cells: int | None = None) -> DataFrame:
    """Add ``out``: a ``dim`` key drawn per fact row with probability weight / total.

    Each fact row draws a point t on [0, W); the key whose interval holds t
    is chosen. Intervals are exploded over fixed-width grid cells so the
    match is an equi-join on the cell plus a range filter, never a
    nested-loop join; a heavy key spans many cells, so its rows spread over
    many tasks. Weights must be non-negative integers; zero or null weights
    are never picked.
    """
    intervals, total, keys = cumulative_intervals(dim, key, weight)
    if total == 0:
        return facts.withColumn(out, F.lit(None).cast("string"))
    # At least one cell per key keeps the intervals per cell, and so the
    # candidates each fact row is compared with, near one or two.
    n_cells = cells or max(keys, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 64)
    width = max(1, -(-total // n_cells))
    grid = intervals.withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("_lo") / F.lit(width)).cast("long"),
        F.floor((F.col("_hi") - 1) / F.lit(width)).cast("long"))))
    point = F.least(F.floor(uniform(seed, salt, F.col(row_key)) * F.lit(float(total))).cast("long"),
                    F.lit(total - 1))
    drawn = facts.withColumn("_t", point).withColumn("_cell", F.floor(F.col("_t") / F.lit(width)).cast("long"))
    picked = drawn.join(grid, "_cell").filter((F.col("_t") >= F.col("_lo")) & (F.col("_t") < F.col("_hi")))
    return picked.withColumnRenamed("_key", out).drop("_cell", "_t", "_lo", "_hi")


def integer_weights(weights: DataFrame, weight: str = "weight", scale_bits: int = 52) -> DataFrame:
    """Normalised double weights as integers summing to at most 2^scale_bits."""
    return weights.withColumn("_iw", F.floor(F.col(weight) * F.lit(float(2 ** scale_bits))).cast("long"))


def seasonal_thinning(df: DataFrame, date: str = "transaction_date", key: str = "transaction_id",
                      keep: Mapping[int, float] | None = None, seed: int = 42) -> DataFrame:
    """Keep each row dated in a listed month with that month's rate; keep all others.

    The decision hashes (seed, key), so it is independent of order and partitioning.
    """
    keep = dict(keep or {11: 0.7, 12: 0.7})
    rate = F.create_map(*[F.lit(x) for kv in keep.items() for x in (int(kv[0]), float(kv[1]))])
    month_rate = rate[F.month(F.col(date))]
    u = uniform(seed, "thin", F.col(key))
    return df.filter(month_rate.isNull() | (u < month_rate))


def file_positions(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Add the 1-based position of each raw row in arrival order (files by name).

    Rows per file are counted (one row per file), turned into running
    offsets over the file names, and joined back; no row is sorted.
    """
    per_file = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return df.join(offsets, "_file").withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row") + 1).cast("long")
    ).drop("_offset")
