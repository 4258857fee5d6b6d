"""Keep the first row per key.

With arrival order (file name, row index), which is unique per row, the
rule is ``row_number() == 1`` over a window partitioned by the key. Spark
plans it with a partial group limit in every scan task before the shuffle,
so each task sends at most one row per key (a hot key costs one row per
task, not all its rows), and column pruning passes through the window, so
the scan reads only the columns the query needs.

With any other ordering, which may tie, ``min_by`` over the whole row picks
exactly one row per key, combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.marks import marked
from shelfwise.plans.checkpoints import write_intermediate
from shelfwise.sources.raw import ORDER_COLUMNS


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = ORDER_COLUMNS,
    as_aggregate: bool = False,
) -> DataFrame:
    """One row per distinct key value: the row that sorts first by ``order_by``.

    Null key values form one group and keep one row. Columns keep their
    order; the order columns survive so later steps can still use them.

    ``as_aggregate`` uses the ``min_by`` form even for arrival order. Its
    result is a grouping on the key, so the optimizer knows the key is
    unique and drops a left join to it when a query uses none of its
    columns; dimension tables use it.
    """
    keys = list(keys)
    arrival = list(order_by) == list(ORDER_COLUMNS) and all(c in df.columns for c in ORDER_COLUMNS)
    if arrival and not as_aggregate:
        return _first_arrivals(df, keys)
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_first"))
    return picked.select(*keys, "_first.*").select(*df.columns)


def _first_arrivals(df: DataFrame, keys: list[str]) -> DataFrame:
    arrival = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    return df.withColumn("_arrival", F.row_number().over(arrival)).filter(
        F.col("_arrival") == 1).drop("_arrival")


def first_of_new_keys(df: DataFrame, key: str, known: DataFrame | None = None) -> DataFrame:
    """The first arrival of each ``key`` of ``df`` that is not in ``known``.

    The keys are compared by themselves first, which runs at once. Whole rows
    are then moved only for keys that repeat or are known, and few others.
    """
    keys = df.groupBy(key).agg((F.count(F.lit(1)) > 1).alias("repeated"))
    if known is None:
        doubtful = write_intermediate(keys.filter("repeated").select(key), "repeated-keys")
    else:
        known = known.select(key, F.lit(True).alias("known")).distinct()
        keys = write_intermediate(keys.join(known, key, "left"), "keys")
        if keys.filter("known is null").isEmpty():
            return df.limit(0)
        doubtful = keys.filter("repeated or known").select(key)
    rows = marked(df, doubtful, [key])
    rest = rows.filter("marked").drop("marked")
    if known is not None:
        rest = rest.join(keys.filter("known").select(key), key, "left_anti")
    return rows.filter("not marked").drop("marked").unionByName(_first_arrivals(rest, [key]))


def distinct_key_count(key: str) -> Column:
    """Aggregate: distinct values of ``key`` with null counting as one value."""
    return F.count_distinct(key) + F.coalesce(F.max(F.col(key).isNull().cast("long")),
                                              F.lit(0).cast("long"))
