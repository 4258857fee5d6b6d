"""The whole ETL: check the raw tables, clean and enrich, write the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import quality as Q
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.raw import RawTables
from shelfwise.sources.warehouse import read_warehouse, write_warehouse


class BadDates(ValueError):
    """A strict build met an unparseable date."""


@dataclass
class BuildResult:
    report: DataFrame
    counts: DataFrame
    run_id: str


def check_dates(raw: RawTables) -> None:
    """Fail if any non-null transaction, registration or opening date does not parse."""
    bad = Q.parse_dates(raw.as_dict(), strict=False).filter(
        F.col("raw_value").isNotNull() & F.col("parsed_date").isNull())
    sample = bad.select("table_name", "id", "raw_value").limit(5).collect()
    if sample:
        shown = "; ".join(f"{r.table_name} {r.id}: '{r.raw_value}'" for r in sample)
        raise BadDates(f"unparseable dates, for example {shown}")


def build_warehouse(raw: RawTables, root: str, strict: bool = True) -> BuildResult:
    """Check, clean, enrich and write the five warehouse tables under ``root``.

    The quality report of the raw tables is written beside the tables of
    the run and returned with the result. With ``strict`` an unparseable date stops the build before
    anything is written. The returned counts are read from the written run.
    """
    if strict:
        check_dates(raw)
    warehouse = Warehouse(raw)

    def others(transactions: DataFrame) -> dict[str, DataFrame]:
        tables = warehouse.starting_from(transactions).tables()
        del tables["transactions"]
        firsts = Q.first_purchases(raw.purchases, transactions)
        return tables | {"ingest_report": Q.raw_ingest_check(raw.as_dict(), firsts)}

    run_id = write_warehouse(warehouse.transactions, others, root)
    spark = raw.purchases.sparkSession
    written = read_warehouse(spark, root)
    kept = spark.read.parquet(f"{root.rstrip('/')}/runs/{run_id}/ingest_report")
    return BuildResult(report=kept, counts=Q.table_counts(written), run_id=run_id)


def _reference_sql() -> str:
    from shelfwise.operators.quality import TABLE_COUNTS_SQL

    return TABLE_COUNTS_SQL


# Reference SQL (DuckDB) for tests: a non-strict build writes the five tables
# with these row counts.
BUILD_WAREHOUSE_SQL = _reference_sql()
