"""Ranges of near equal row counts over a long column, known by number on the driver and in tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, column: str, ranges: int | None = None) -> np.ndarray:
    """The greatest value of each range, ascending; every bound is a value of the column.

    There are four ranges for each shuffle partition unless ``ranges`` says
    otherwise, fewer where values repeat. Nulls are left out.
    """
    if ranges is None:
        ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(i + 1) / ranges for i in range(ranges)]
    found = df.agg(F.percentile_approx(column, shares, max(10_000, 20 * ranges)), F.max(column)).first()
    return np.unique([*(found[0] or []), found[1]] if found[1] is not None else [0]).astype(np.int64)


def number_ranges(value: Column, bounds: np.ndarray) -> Column:
    """The number of the range that holds a value; values above the last bound are in the last."""
    @F.pandas_udf("int")
    def number(values: pd.Series) -> pd.Series:
        return pd.Series(np.minimum(np.searchsorted(bounds, values.to_numpy()), len(bounds) - 1))

    return number(value)
