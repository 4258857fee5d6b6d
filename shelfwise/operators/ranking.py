"""Exact n-tiles over a whole table without a single-partition window.

``ntile`` over an unpartitioned window sorts every row in one task. Here
the rows are range-partitioned on the full ordering (ties broken by the
key, so partitions split cleanly), sorted within each partition and written
to the checkpoint folder as Parquet together with each row's partition id
and position, which freezes the sampled range bounds. Each partition is
counted from the written copy, the running offsets (one number per partition) come
back to the driver, and a row's global rank is its partition's offset plus
its position inside the partition. The tile follows from the rank:

for 0-based rank ``i`` of ``n`` rows in ``k`` tiles, with ``q = n div k``,
``r = n mod k`` and ``cut = r (q + 1)``, the tile is ``i div (q + 1) + 1``
when ``i < cut`` and ``r + (i - cut) div q + 1`` otherwise; the first
``r`` tiles get one row more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.checkpoints import write_intermediate


def tile_of_rank(rank: Column, n: int, k: int) -> Column:
    """1-based tile of a 0-based rank among ``n`` rows split into ``k`` tiles."""
    q, r = divmod(n, k)
    cut = r * (q + 1)
    first = F.floor(rank / F.lit(q + 1)).cast("int") + 1
    if q == 0:
        return first
    rest = F.lit(r) + F.floor((rank - F.lit(cut)) / F.lit(q)).cast("int") + 1
    return F.when(rank < F.lit(cut), first).otherwise(rest).cast("int")


def global_rank(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                name: str = "_rank") -> tuple[DataFrame, int]:
    """``df`` with a 0-based rank in ``order`` (which must be a total order), and the row count."""
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    placed = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order) \
        .withColumns({"_pid": pid, "_pos": pos})
    placed = write_intermediate(placed, "ranked")
    counts = dict(placed.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return placed.withColumn(name, F.lit(0).cast("long")).drop("_pid", "_pos"), 0
    base = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    return placed.withColumn(name, base + F.col("_pos")).drop("_pid", "_pos"), running


def ntile(df: DataFrame, order: Sequence[Column], tiles: int, name: str,
          partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the exact ``tiles``-quantile of each row in ``order``."""
    ranked, n = global_rank(df, order, partitions, "_rank")
    if n == 0:
        return ranked.withColumn(name, F.lit(None).cast("int")).drop("_rank")
    return ranked.withColumn(name, tile_of_rank(F.col("_rank"), n, tiles)).drop("_rank")
