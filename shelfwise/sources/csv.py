"""Headered CSV datasets that round-trip exactly.

Quotes are doubled inside quoted values (as spreadsheet tools expect), white
space is never trimmed, a null is an empty field and an empty string is a
quoted empty field. On reading, quoted empties are mapped back to ``""`` so
null and empty stay apart. ``multiLine`` keeps line breaks inside quoted
values; a multi-line file is read by one task, so large tables should be
written as many part files, which is what a distributed write produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Placeholder the reader gives a quoted empty field, mapped back to "".
_EMPTY_MARK = "\u0001"

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": _EMPTY_MARK,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV dataset at ``path``, replacing any earlier one."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by ``write_csv`` with its fixed schema."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of a CSV dataset."""
    return spark.read.options(header=True, multiLine=True, escape='"').csv(path).columns


def round_trip(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as CSV under ``root`` and read it back with its schema.

    Returns (table_name, rows_written, rows_read, rows_differing), where
    rows_differing is the size of the multiset difference in both directions.
    """
    parts = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv(df.sparkSession, path, df.schema)
        label = F.lit(name).alias("table_name")
        written = df.agg(F.count(F.lit(1)).alias("rows_written")).select(label, "rows_written")
        read = back.agg(F.count(F.lit(1)).alias("rows_read")).select(label, "rows_read")
        differing = df.exceptAll(back).unionAll(back.exceptAll(df)).agg(
            F.count(F.lit(1)).alias("rows_differing")).select(label, "rows_differing")
        parts.append(written.join(read, "table_name").join(differing, "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for tests: an exact round trip writes and reads
# every row and differs in none.
CSV_ROUND_TRIP_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, "
    f"0::BIGINT AS rows_differing FROM {t}"
    for t in ("customers", "products", "stores", "purchases"))
