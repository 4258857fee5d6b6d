"""Load the raw tables with fixed schemas and a file-order key.

"First row" in this library means first in arrival order: files in name
order, rows in file order. A distributed scan has no order of its own, so
each row carries ``_file`` (the file's full path, so files with the same
name in different sub-folders never tie) and ``_row`` (row index within the
file) from Spark's hidden file metadata. These two columns are the tie-break
for every "first row per key" rule and never reach an output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.schemas import RAW_SCHEMAS

ORDER_COLUMNS = ("_file", "_row")


class SchemaMismatch(ValueError):
    """A raw table lacks a required column or holds it with another type."""


def check_schema(df: DataFrame, table: str) -> None:
    """Fail when a required column is missing or of another type."""
    expected = RAW_SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the _file and _row arrival-order columns of a file scan."""
    return df.withColumns({
        "_file": F.col("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    })


def read_raw_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw table stored as Parquet, checked against its fixed schema.

    Columns come out in schema order, with the two arrival-order columns last.
    """
    df = spark.read.parquet(path)
    check_schema(df, table)
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    return with_file_order(df).select(*cols, *ORDER_COLUMNS)


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw table stored as headered CSV, parsed with its fixed schema.

    Fails when the header lacks a column of the schema.
    """
    from shelfwise.sources.csv import header_of, read_csv

    schema = RAW_SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in header_of(spark, path)]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    return with_file_order_csv(read_csv(spark, path, schema))


def with_file_order_csv(df: DataFrame) -> DataFrame:
    """Arrival order of a CSV scan: file name, then position within the file.

    A multi-line CSV file is read whole by one task, so the position from
    ``monotonically_increasing_id`` within that task is the row's position
    in the file.
    """
    pos = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return df.withColumns({"_file": F.col("_metadata.file_path"), "_row": pos})


def strip_order(df: DataFrame) -> DataFrame:
    """Drop the arrival-order columns before a result leaves the library."""
    return df.drop(*ORDER_COLUMNS)


@dataclass(frozen=True)
class RawTables:
    """The four raw tables of one data set, each with its arrival order."""

    purchases: DataFrame
    customers: DataFrame
    products: DataFrame
    stores: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "purchases": self.purchases,
            "customers": self.customers,
            "products": self.products,
            "stores": self.stores,
        }


def load_raw(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawTables:
    """Open the four raw tables ``<folder>/<table>.<fmt>``; nothing is read yet."""
    reader = read_raw_parquet if fmt == "parquet" else read_raw_csv
    return RawTables(**{t: reader(spark, f"{folder}/{t}.{fmt}", t) for t in RAW_SCHEMAS})
