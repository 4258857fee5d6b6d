"""The warehouse on storage: five Parquet tables under one root.

Each build writes a complete new set of tables into its own run folder and
only then appends that run to the ledger of published runs. Readers follow the record, so a
build that stops part-way is never visible and a rerun simply publishes a
fresh, identical set. Earlier run folders are left for a retention job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.checkpoints import session_setting
from shelfwise.sources.published import current_folder, publish

#: Dimensions too large to broadcast are joined by hash where each task's share of one is
#: below this size, so that the wide sales rows need no sorting.
_HASH_JOIN_SIZE = ("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")

WAREHOUSE_TABLES = ("transactions", "customers", "products", "stores", "fact_sales")


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str] = ("year",),
                    sort_by: Sequence[str] = ("transaction_date", "category", "region"),
                    files_per_partition_value: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_by`` with rows sorted by ``sort_by``.

    Rows are range-partitioned on the partition and sort columns, so each
    task writes a contiguous slice and each file's min/max statistics cover
    a narrow range: a filter on the partition column skips
    whole folders and a filter on the sort columns skips row groups. Null
    partition values get their own folder.
    """
    partition_by, sort_by = list(partition_by), list(sort_by)
    n = files_per_partition_value or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A hash of the whole row as the last range key splits a hot prefix (one
    # busy day) across tasks instead of handing it to a single writer.
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    laid_out = df.repartitionByRange(n, *partition_by, *sort_by, spread).sortWithinPartitions(
        *partition_by, *sort_by)
    laid_out.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def write_warehouse(transactions: DataFrame, others: Callable[[DataFrame], Mapping[str, DataFrame]],
                    root: str, fact_partition_by: Sequence[str] = ("year",)) -> str:
    """Write the warehouse as a new run under ``root`` and publish it; returns the run id.

    The transactions are written first. ``others`` makes the remaining tables
    (and any further ones, such as a quality report) from the written
    transactions, so that no row is cleaned or written twice.
    """
    spark = transactions.sparkSession

    def write(base: str) -> None:
        transactions.write.mode("overwrite").parquet(f"{base}/transactions")
        for name, df in others(spark.read.parquet(f"{base}/transactions")).items():
            if name == "fact_sales":
                write_clustered(df, f"{base}/{name}", fact_partition_by)
            else:
                df.write.mode("overwrite").parquet(f"{base}/{name}")

    with session_setting(spark, *_HASH_JOIN_SIZE):
        return publish(spark, root, write)


def read_warehouse(spark: SparkSession, root: str, register_views: bool = False
                   ) -> dict[str, DataFrame]:
    """Open the published tables; optionally register them as temporary views by name."""
    base = current_folder(spark, root)
    tables = {name: spark.read.parquet(f"{base}/{name}") for name in WAREHOUSE_TABLES}
    if register_views:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables



def _reference_sql() -> str:
    from shelfwise.operators.transform import LOADED_TABLES_SQL

    return LOADED_TABLES_SQL + (
        "SELECT transaction_date, year, category, region, customer_id, product_id, store_id, "
        "total_amount, profit FROM fact")


# Reference SQL (DuckDB) for tests: reading the clustered fact back gives
# exactly these rows.
CLUSTERED_FACT_WRITE_SQL = _reference_sql()
