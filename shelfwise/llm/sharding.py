"""A uniform shuffle of a table into shards whose row counts differ by one at most.

How many rows each input partition sends to each cell (a run of consecutive
slots of one shard) is drawn exactly, as if all rows had been permuted at
once: the counts follow the multivariate hypergeometric law. Every task draws
its own row of that matrix by halving the list of partitions with seeded
draws, so no matrix is held anywhere. The task permutes its rows over the
cells, the rows are exchanged by cell, and each cell is permuted again, which
gives the slots.

The input is first written to the checkpoint folder, so partitions and their
row order stay as counted when a task runs again. Equal rows are separate
rows. An empty table gives an empty result. Columns of the input that have
the names of the results (``shard``, ``slot``) are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfwise.plans.checkpoints import write_intermediate

#: Rows of one cell at most; a task permutes whole cells.
CELL_ROWS = 1_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are among the ``good`` ones; any size."""
    total = good + bad
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mean = draws * good / total
    deviation = math.sqrt(mean * (bad / total) * (total - draws) / max(1, total - 1))
    low, high = max(low, int(mean - 12 * deviation) - 12), min(high, int(mean + 12 * deviation) + 12)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def split_counts(rng: np.random.Generator, room: np.ndarray, draws: int) -> np.ndarray:
    """Counts per cell of ``draws`` rows out of cells with ``room`` rows each."""
    taken = np.zeros_like(room)
    left = int(room.sum())
    for i, n in enumerate(room.tolist()):
        if draws == 0:
            break
        left -= n
        taken[i] = hypergeometric(rng, n, left, draws)
        draws -= int(taken[i])
    return taken


def partition_counts(seed: int, rows: np.ndarray, cells: np.ndarray, partition: int) -> np.ndarray:
    """One partition's row of the communication matrix, the same wherever it is drawn."""
    low, high, room = 0, len(rows), cells
    while high - low > 1:
        middle = (low + high) // 2
        first = split_counts(np.random.default_rng([seed, low, high]), room, int(rows[low:middle].sum()))
        if partition < middle:
            high, room = middle, first
        else:
            low, room = middle, room - first
    return room


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard)."""
    df = write_intermediate(df.drop("shard", "slot"), "shards")
    counted = {r["p"]: r["n"] for r in
               df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = np.array([counted.get(p, 0) for p in range(max(counted, default=0) + 1)])
    total = int(rows.sum())
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    cells = [(s, start, min(cell_rows, size - start))
             for s, size in enumerate(sizes) for start in range(0, size, cell_rows)]
    room = np.array([n for *_, n in cells], dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        left = None
        rng = np.random.default_rng([seed, len(rows), partition])
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if left is None:
                left = partition_counts(seed, rows, room, partition)
            if batch.num_rows > left.sum():
                raise RuntimeError("the written table was split differently from when it was counted")
            here = split_counts(rng, left, batch.num_rows)
            left = left - here
            cell = rng.permutation(np.repeat(np.arange(len(room)), here))
            order = rng.integers(0, 2**63, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(order)],
                                             [*batch.schema.names, "_cell", "_order"])
        if left is not None and left.any():
            raise RuntimeError("the written table was split differently from when it was counted")

    dealt = df.mapInArrow(deal, StructType([*df.schema.fields, StructField("_cell", LongType()),
                                            StructField("_order", LongType())]))
    if not cells:
        return df.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    # Cells are cut from each shard in order, so both follow from the cell's number.
    first_cell = np.cumsum([0] + [-(-size // cell_rows) for size in sizes])
    shard = sum((F.col("_cell") >= int(c)).cast("int") for c in first_cell[1:-1]) if shards > 1 else F.lit(0)
    start = (F.col("_cell") - F.element_at(F.lit(first_cell), F.col("shard") + 1)) * cell_rows
    place = F.row_number().over(Window.partitionBy("_cell").orderBy("_order"))
    return (dealt.withColumn("slot", place.cast("long") - 1).withColumn("shard", shard)
            .withColumn("slot", F.col("slot") + start).drop("_cell", "_order"))
