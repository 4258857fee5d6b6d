"""Document fingerprints by consistent weighted sampling.

A document is a set of words with their counts as weights. For each sample,
every word gets gamma-distributed numbers that depend on the word alone, and
the word with the least resulting value is drawn together with its quantised
weight. Two documents draw the same with a chance equal to their generalised
Jaccard similarity (sum of the lesser weights over sum of the greater ones),
so the share of equal samples estimates it.

The numbers come from a table of ``SLOTS`` rows. A word takes some of them from
one row and some from another, both chosen by its hash, so that hardly two words
share all of them, however many a text has. Equal texts have equal fingerprints.
A text without words (also null) has an empty fingerprint, which is like another
empty one and unlike all others. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shelfwise.llm.ranges import number_ranges, range_bounds
from shelfwise.llm.shingles import word_hashes

SLOTS, SAMPLES = 1 << 16, 128


@lru_cache(1)
def draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each slot and sample: the step r, the offset beta and log c."""
    rng = np.random.default_rng(17)
    shape = (SLOTS, SAMPLES)
    step = rng.standard_gamma(2, shape, np.float32)
    scale = np.log(rng.standard_gamma(2, shape, np.float32))
    return step, rng.random(shape, np.float32), scale


def weighted_samples(text: str) -> str:
    """The fingerprint: four hexadecimal digits for each sample."""
    words = word_hashes(text.encode())
    if len(words) == 0:
        return ""
    words, weights = np.unique(words, return_counts=True)
    steps, offsets, scales = draws()
    near, far = (((words >> np.uint64(bits)) & np.uint64(SLOTS - 1)).astype(np.int64) for bits in (0, 16))
    step, offset, scale = steps[near], offsets[near], scales[far]
    level = np.floor(np.log(weights.astype(np.float32))[:, None] / step + offset)
    value = scale - step * (level - offset) - step
    drawn = value.argmin(axis=0)
    level = level[drawn, np.arange(SAMPLES)].astype(np.int64)
    return (((words[drawn] >> np.uint64(32)).astype(np.int64) + level * 30103) & 0xFFFF).astype(">u2").tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprints of whole texts."""
    for texts in batches:
        yield pd.Series([weighted_samples(text or "") for text in texts], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of equal samples of two fingerprints."""
    def share(a: str, b: str) -> float:
        if not a or not b:
            return float(a == b)
        return float(np.mean(np.frombuffer(bytes.fromhex(a), ">u2") == np.frombuffer(bytes.fromhex(b), ">u2")))

    return pd.Series([share(a, b) for a, b in zip(left, right)], dtype=float)


def beside_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Each row with ``next_<column>`` of the row after it in descending id; the first follows the last.

    Rows lie in ranges of the id, and the first row of each range is also
    sent to the range before it. Rows without id come last, and rows that
    share an id follow each other in the order of ``columns``.
    """
    place = F.coalesce(F.col(id_col), F.lit(-2**63))
    bounds = range_bounds(docs.select(place.alias("place")), "place")
    ranges = F.array("range", F.when(F.col("place").isin(bounds.tolist()),
                                     F.pmod(F.col("range") + 1, F.lit(len(bounds)))))
    sent = docs.withColumn("place", place).withColumn("range", number_ranges(F.col("place"), bounds)) \
        .select("*", F.posexplode(F.array_compact(ranges)).alias("guest", "at")).drop("range")
    order = Window.partitionBy("at").orderBy("guest", F.desc("place"), *columns)
    return sent.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}) \
        .filter("guest = 0").drop("guest", "at", "place")


def edited(text: Column, following: Column) -> Column:
    """The text with its last third replaced by as much of the start of the following text."""
    size = F.length(text)
    replaced = F.floor(size / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), size - replaced), F.substring(following, F.lit(1), replaced))
