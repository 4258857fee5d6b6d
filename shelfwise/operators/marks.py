"""Rows whose key may stand in a given set, told apart where they are read.

The keys are marked by hash in a bitmap that goes to every task, a few bits a
key. Rows that are not marked are surely not in the set, so a join or a
grouping that concerns the set alone need not move them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def marked(rows: DataFrame, keys: DataFrame, columns: Sequence[str], bits: int = 8) -> DataFrame:
    """``rows`` with the boolean ``marked``: true for those whose ``columns`` equal a row of ``keys``.

    It is true for one in ``bits`` of the other rows at most. ``keys`` is read
    twice; its columns have the types of those in ``rows``.
    """
    slots = bits * keys.count() + 1
    slot = F.pmod(F.xxhash64(*columns), F.lit(slots))
    # Bits are numbered from 0 within their part of the bitmap, part by part.
    bitmap = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_marks"))
    byte = "cast(conv(hex(substring(_marks, cast(bitmap_bit_position(_slot) div 8 as int) + 1, 1)), 16, 10) as int)"
    return rows.withColumn("_slot", slot) \
        .join(F.broadcast(bitmap), F.bitmap_bucket_number("_slot") == F.col("_part"), "left") \
        .withColumn("marked", F.expr(f"coalesce(getbit({byte}, cast(bitmap_bit_position(_slot) % 8 as int)) = 1, false)")) \
        .drop("_slot", "_part", "_marks")
