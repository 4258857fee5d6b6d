"""Every version of each customer, product and store, as repeated exports change them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.checkpoints import write_intermediate
from shelfwise.sources.published import publish
from shelfwise.sources.raw import ORDER_COLUMNS

#: Key of each master table with a history.
MASTER_KEYS = {"customers": "customer_id", "products": "product_id", "stores": "store_id"}


def dimension_versions(master: DataFrame, key: str) -> DataFrame:
    """One row per id and version, with ``version``, ``is_current`` and ``changed_columns``.

    A row that differs in any column from the row of its id just before it, in
    arrival order, starts a version; null equals null. Rows without an id are
    left out. The rows are range-partitioned by id and arrival, so that an id
    exported very often spans several blocks; each block's last row and number
    of versions are carried on to the next one.
    """
    columns = [c for c in master.columns if c not in ORDER_COLUMNS]
    content = F.struct(*columns)
    blocks = write_intermediate(
        master.filter(F.col(key).isNotNull()).repartitionByRange(key, *ORDER_COLUMNS)
        .withColumn("_block", F.spark_partition_id()), "exports")

    in_block = Window.partitionBy(key, "_block").orderBy(*ORDER_COLUMNS)
    by_block = Window.partitionBy(key).orderBy("_block")
    last_rows = blocks.groupBy(key, "_block").agg(F.max_by(content, F.struct(*ORDER_COLUMNS)).alias("_last"))
    carried = last_rows.select(key, "_block", F.lag("_last").over(by_block).alias("_carried")).filter("_carried is not null")
    compared = blocks.withColumn("_before", F.lag(content).over(in_block)).join(carried, [key, "_block"], "left") \
        .withColumn("_before", F.coalesce("_before", "_carried"))
    changes = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in columns]))
    starts = compared.withColumn("changed_columns", F.when(F.col("_before").isNull(), F.array().cast("array<string>"))
                                 .otherwise(changes)) \
        .filter(F.col("_before").isNull() | (F.size("changed_columns") > 0)).drop("_before", "_carried")

    starts = write_intermediate(starts, "versions")
    counts = starts.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(key, "_block", (F.sum("_n").over(by_block) - F.col("_n")).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy(key)).alias("_total"))
    numbered = starts.withColumn("_place", F.row_number().over(in_block)).join(offsets, [key, "_block"]) \
        .withColumn("version", (F.col("_offset") + F.col("_place")).cast("int"))
    return numbered.select(*columns, "version", (F.col("version") == F.col("_total")).alias("is_current"), "changed_columns")


def write_history(masters: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write a history table per master table, replacing earlier ones; returns what changed in each version.

    The tables lie under the current run's folder by name, each with the
    master's columns, ``version`` and ``is_current``.
    """
    histories = {name: write_intermediate(dimension_versions(masters[name], key), f"{name}-history")
                 for name, key in MASTER_KEYS.items()}

    def write(path: str) -> None:
        for name, history in histories.items():
            history.drop("changed_columns").write.parquet(f"{path}/{name}")

    publish(next(iter(histories.values())).sparkSession, root, write)
    changes = None
    for name, key in MASTER_KEYS.items():
        part = histories[name].select(F.lit(name.capitalize()).alias("table_name"), F.col(key).alias("id"),
                                      "version", "is_current", "changed_columns")
        changes = part if changes is None else changes.unionAll(part)
    return changes


def read_history(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current history of one master table."""
    from shelfwise.sources.published import current_folder

    return spark.read.parquet(f"{current_folder(spark, root)}/{table}")


def _reference_sql() -> str:
    from shelfwise.sources.schemas import RAW_SCHEMAS

    parts = []
    for name, key in MASTER_KEYS.items():
        columns = RAW_SCHEMAS[name].names
        changed = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in columns)
        parts.append(f"""
SELECT '{name.capitalize()}' AS table_name, id, (row_number() OVER v)::INT AS version,
  lead(o) OVER v IS NULL AS is_current, CASE WHEN row_number() OVER v = 1 THEN [] ELSE changed END AS changed_columns
FROM (SELECT {key} AS id, o, row_number() OVER w AS place, list_filter([{changed}], lambda x: x IS NOT NULL) AS changed
      FROM (SELECT *, row_number() OVER () AS o FROM {name}) WHERE {key} IS NOT NULL
      WINDOW w AS (PARTITION BY {key} ORDER BY o))
WHERE place = 1 OR len(changed) > 0 WINDOW v AS (PARTITION BY id ORDER BY o)""")
    return "\nUNION ALL".join(parts)


# Reference SQL (DuckDB) for tests: each version and the columns it changed.
DIMENSION_HISTORY_SQL = _reference_sql()
