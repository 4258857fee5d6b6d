"""Data-quality checks of the raw feed and the loaded warehouse.

The checks only report; nothing here removes or rewrites a row. Each count
is one aggregation, and orphan counts use a left join to the master's
distinct keys so one pass over the facts yields the figure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfwise.functions.calendar import is_date_text, parse_date, parse_date_strict
from shelfwise.functions.money import money, ratio, wide_sum
from shelfwise.operators.dedup import distinct_key_count
from shelfwise.operators.transform import deduplicate_purchases
from shelfwise.plans.checkpoints import write_intermediate
from shelfwise.sources.raw import ORDER_COLUMNS, strip_order
from shelfwise.sources.schemas import TABLE_LABELS

# Raw tables in report order.
REPORT_ORDER = ("customers", "products", "stores", "purchases")

# Text date column and id column of each raw table that carries a date.
DATE_COLUMNS = {
    "purchases": ("transaction_date", "transaction_id"),
    "customers": ("registration_date", "customer_id"),
    "stores": ("opening_date", "store_id"),
}

# Foreign keys of a sale line and the master each refers to.
REFERENCES = {"customer": ("customer_id", "customers"), "product": ("product_id", "products"),
              "store": ("store_id", "stores")}


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ORDER_COLUMNS]


def null_cells(df: DataFrame):
    """Aggregate: null cells over all data columns of ``df`` (NaN counts as missing
    in floating-point columns)."""
    types = dict(df.dtypes)
    total = F.lit(0).cast("long")
    for c in _data_columns(df):
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        total = total + F.count_if(missing)
    return total


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null cells per raw table, repeated rows included, before any cleaning."""
    parts = [
        tables[t].agg(null_cells(tables[t]).alias("missing_values")).select(
            F.lit(TABLE_LABELS[t]).alias("table_name"), "missing_values")
        for t in REPORT_ORDER if t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_count(purchases: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows before and after keeping one row per id (null counts as one id)."""
    return purchases.agg(
        F.count(F.lit(1)).alias("rows_before"),
        distinct_key_count(key).alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def negative_amounts(purchases: DataFrame, column: str = "total_amount",
                     count: Observation | None = None) -> DataFrame:
    """Deduplicated purchase rows whose ``column`` is strictly below zero.

    ``count`` reports their number as ``negative_rows`` once the rows are read.
    """
    rows = strip_order(deduplicate_purchases(purchases)).filter(F.col(column) < 0)
    return rows.observe(count or Observation("negative_amounts"), F.count(F.lit(1)).alias("negative_rows"))


def parse_dates(tables: Mapping[str, DataFrame], strict: bool = True) -> DataFrame:
    """Every raw date value with its parsed date.

    With ``strict`` a non-null value that is not a real yyyy-MM-dd day fails
    the job; otherwise it parses to null.
    """
    parts = []
    for t in ("purchases", "customers", "stores"):
        col, key = DATE_COLUMNS[t]
        parsed = parse_date_strict(col, f"{t}.{col}") if strict else parse_date(col)
        parts.append(tables[t].select(
            F.lit(TABLE_LABELS[t]).alias("table_name"), F.col(key).alias("id"),
            F.col(col).alias("raw_value"), parsed.alias("parsed_date")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def invalid_date_count(df: DataFrame, column: str):
    """Aggregate: non-null values of ``column`` that are not valid dates."""
    return F.count_if(F.col(column).isNotNull() & ~is_date_text(column))


def _master_keys(master: DataFrame, key: str) -> DataFrame:
    return master.select(F.col(key).alias("_key")).filter(F.col("_key").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))


def orphan_flags(facts: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """Facts with one boolean per reference: true when the key is null or unknown."""
    flagged = facts
    for ref, (key, table) in REFERENCES.items():
        keys = _master_keys(masters[table], key).withColumnRenamed("_known", f"_known_{ref}")
        flagged = flagged.join(keys, flagged[key] == keys["_key"], "left").drop("_key")
    return flagged.withColumns({
        f"invalid_{ref}": F.col(f"_known_{ref}").isNull() for ref in REFERENCES
    }).drop(*[f"_known_{ref}" for ref in REFERENCES])


def orphan_counts(facts: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """(reference, orphans) for customer, product and store: facts whose key is null or unknown.

    One pass over the facts counts each (reference, key), combined map-side,
    so the join to the masters' keys sees one row per key instead of every fact.
    """
    keys = F.array(*[F.struct(F.lit(ref).alias("reference"), F.col(key).alias("_key"))
                     for ref, (key, _) in REFERENCES.items()])
    per_key = facts.select(F.inline(keys)).groupBy("reference", "_key").agg(F.count(F.lit(1)).alias("_n"))
    parts = [_master_keys(masters[table], key).withColumn("reference", F.lit(ref))
             for ref, (key, table) in REFERENCES.items()]
    known = parts[0].unionByName(parts[1]).unionByName(parts[2])
    unknown = per_key.join(known, ["reference", "_key"], "left").filter(F.col("_known").isNull())
    return unknown.agg(*[
        F.coalesce(F.sum(F.when(F.col("reference") == ref, F.col("_n"))), F.lit(0)).cast("long").alias(ref)
        for ref in REFERENCES]).unpivot([], list(REFERENCES), "reference", "orphans")


def referential_integrity(purchases: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicated transactions whose customer, product or store matches no master row."""
    dedup = strip_order(deduplicate_purchases(purchases)).select(
        *[key for key, _ in REFERENCES.values()])
    return orphan_counts(dedup, masters).withColumnRenamed("orphans", "invalid_references")


def invalid_references(purchases: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """The deduplicated transaction rows behind each invalid reference count."""
    dedup = strip_order(deduplicate_purchases(purchases))
    flagged = orphan_flags(dedup, masters)
    parts = [flagged.filter(F.col(f"invalid_{ref}")).select(F.lit(ref).alias("reference"),
                                                             *dedup.columns)
             for ref in REFERENCES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def table_counts(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of the five warehouse tables."""
    labels = [("customers", "Customers"), ("products", "Products"), ("stores", "Stores"),
              ("transactions", "Transactions"), ("fact_sales", "Fact Sales")]
    parts = [warehouse[t].agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(label).alias("table_name"), "record_count") for t, label in labels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transaction_profile(tx: DataFrame) -> DataFrame:
    """One row: distinct customers, products and stores, date range, revenue, mean value."""
    return tx.agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("store_id").alias("unique_stores"),
        F.min("transaction_date").alias("earliest_date"),
        F.max("transaction_date").alias("latest_date"),
        money(F.sum("total_amount")).alias("total_revenue"),
        money(ratio(wide_sum("total_amount"), F.count(F.lit(1)).cast("decimal(20,0)"))).alias(
            "avg_transaction_value"),
    )


def relationship_check(tx: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """For the four many-to-one links: repeated dimension keys and orphan facts."""
    rows = []
    # Two checks read the deduplicated references, so they are written once.
    tx = write_intermediate(tx.select("transaction_date", *[key for key, _ in REFERENCES.values()]), "references")
    undated = tx.agg(F.count_if(F.col("transaction_date").isNull()).alias("orphans")).select(
        F.lit("date").alias("reference"), "orphans")
    orphan_rows = orphan_counts(tx, masters).unionByName(undated).select(
        F.col("reference").alias("dimension"), F.col("orphans").alias("orphan_facts"))
    for ref, (key, table) in REFERENCES.items():
        dup = masters[table].filter(F.col(key).isNotNull()).groupBy(key).count() \
            .agg(F.count_if(F.col("count") > 1).alias("duplicate_keys"))
        rows.append(dup.select(F.lit(ref).alias("dimension"), "duplicate_keys"))
    rows.append(tx.sparkSession.range(1).select(F.lit("date").alias("dimension"),
                                                F.lit(0).cast("long").alias("duplicate_keys")))
    dups = rows[0]
    for r in rows[1:]:
        dups = dups.unionByName(r)
    return dups.join(orphan_rows, "dimension").select("dimension", "duplicate_keys",
                                                      "orphan_facts")


#: What the checks of deduplicated purchases read.
CHECKED_COLUMNS = ["transaction_date", "total_amount", *[key for key, _ in REFERENCES.values()]]


def first_purchases(purchases: DataFrame, transactions: DataFrame) -> DataFrame:
    """The ``CHECKED_COLUMNS`` of the deduplicated purchases, from loaded transactions at hand.

    Loaded transactions lack the row without an id and the text of dates that
    did not parse. Only purchases without an id or a valid date are gone through for these.
    """
    odd = deduplicate_purchases(purchases.filter(
        F.col("transaction_id").isNull() | ~F.coalesce(is_date_text("transaction_date"), F.lit(False))))
    # A transaction without a date came from the first of its rows, which is then the first of the odd ones too.
    undated = transactions.filter(F.col("transaction_date").isNull()).select("transaction_id")
    rest = odd.filter(F.col("transaction_id").isNull()).unionByName(odd.join(undated, "transaction_id", "left_semi"))
    dated = transactions.filter(F.col("transaction_date").isNotNull()).withColumn(
        "transaction_date", F.col("transaction_date").cast("string"))
    return dated.select(*CHECKED_COLUMNS).unionByName(
        write_intermediate(rest.select(*CHECKED_COLUMNS), "undated"))


def raw_ingest_check(tables: Mapping[str, DataFrame], firsts: DataFrame | None = None) -> DataFrame:
    """Sixteen (table_name, check_name, value) rows over the raw tables; report only.

    ``firsts`` are the ``CHECKED_COLUMNS`` of the deduplicated purchases, where they are at hand.
    """
    purchases = tables["purchases"]
    dedup = firsts if firsts is not None else write_intermediate(
        strip_order(deduplicate_purchases(purchases)).select(*CHECKED_COLUMNS), "references")
    checks = []
    for t in REPORT_ORDER:
        df = tables[t]
        aggs = [F.count(F.lit(1)).alias("rows"), null_cells(df).alias("missing_values")]
        if t in ("customers", "stores"):
            aggs.append(invalid_date_count(df, DATE_COLUMNS[t][0]).alias("invalid_dates"))
        one = df.agg(*aggs)
        if t == "purchases":
            one = one.crossJoin(dedup.agg(F.count(F.lit(1)).alias("_kept"))).withColumn(
                "duplicates_removed", F.col("rows") - F.col("_kept")).drop("_kept")
        names = [c for c in one.columns]
        checks.append(one.unpivot([], names, "check_name", "value").select(
            F.lit(TABLE_LABELS[t]).alias("table_name"), "check_name",
            F.col("value").cast("long").alias("value")))
    tx_checks = dedup.agg(
        F.count_if(F.col("total_amount") < 0).alias("negative_amounts"),
        invalid_date_count(dedup, "transaction_date").alias("invalid_dates"),
    )
    checks.append(tx_checks.unpivot([], tx_checks.columns, "check_name", "value").select(
        F.lit("Transactions").alias("table_name"), "check_name",
        F.col("value").cast("long").alias("value")))
    checks.append(orphan_counts(dedup, tables).select(
        F.lit("Transactions").alias("table_name"),
        F.concat(F.lit("invalid_"), F.col("reference"), F.lit("_refs")).alias("check_name"),
        F.col("orphans").alias("value")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB) for tests over the raw tables and
# ``transform.LOADED_TABLES_SQL``.

def _reference_sql():
    from shelfwise.functions.money import mean_sql
    from shelfwise.operators.transform import DATE_SQL, DEDUPLICATE_PURCHASES_SQL
    from shelfwise.operators.transform import LOADED_TABLES_SQL as W
    from shelfwise.sources.schemas import RAW_SCHEMAS

    def nulls(t: str) -> str:
        return " + ".join(f"(count(*) - count({f.name}))" for f in RAW_SCHEMAS[t].fields)

    def bad_dates(c: str) -> str:
        return f"count(*) FILTER (WHERE {c} IS NOT NULL AND {DATE_SQL.format(c=c)} IS NULL)"

    missing = "\nUNION ALL ".join(
        f"SELECT '{TABLE_LABELS[t]}' AS table_name, ({nulls(t)})::BIGINT AS missing_values FROM {t}"
        for t in REPORT_ORDER)
    dup = """SELECT count(*) AS rows_before,
  count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS rows_after,
  count(*) - count(DISTINCT transaction_id) - max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END)
    AS rows_removed FROM purchases"""
    negative = f"SELECT * FROM ({DEDUPLICATE_PURCHASES_SQL}) WHERE total_amount < 0"
    parse = "\nUNION ALL ".join(
        f"SELECT '{TABLE_LABELS[t]}' AS table_name, {key} AS id, {col} AS raw_value, "
        f"{DATE_SQL.format(c=col)} AS parsed_date FROM {t}"
        for t, (col, key) in DATE_COLUMNS.items())
    refs = f"""
WITH d AS ({DEDUPLICATE_PURCHASES_SQL})
SELECT 'customer' AS reference, count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN
  (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS invalid_references FROM d
UNION ALL SELECT 'product', count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN
  (SELECT product_id FROM products WHERE product_id IS NOT NULL)) FROM d
UNION ALL SELECT 'store', count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN
  (SELECT store_id FROM stores WHERE store_id IS NOT NULL)) FROM d"""
    counts = W + """
SELECT 'Customers' AS table_name, count(*) AS record_count FROM cust
UNION ALL SELECT 'Products', count(*) FROM prod UNION ALL SELECT 'Stores', count(*) FROM shop
UNION ALL SELECT 'Transactions', count(*) FROM tx UNION ALL SELECT 'Fact Sales', count(*) FROM fact"""
    profile = W + f"""
SELECT count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products,
  count(DISTINCT store_id) AS unique_stores, min(transaction_date) AS earliest_date,
  max(transaction_date) AS latest_date, sum(total_amount)::DECIMAL(18,2) AS total_revenue,
  {mean_sql("total_amount")} AS avg_transaction_value FROM tx"""
    relation = W + """
SELECT 'customer' AS dimension,
  (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
   GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT count(*) FROM tx WHERE customer_id IS NULL OR customer_id NOT IN
   (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_facts
UNION ALL SELECT 'product',
  (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL
   GROUP BY product_id HAVING count(*) > 1)),
  (SELECT count(*) FROM tx WHERE product_id IS NULL OR product_id NOT IN
   (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL SELECT 'store',
  (SELECT count(*) FROM (SELECT store_id FROM stores WHERE store_id IS NOT NULL
   GROUP BY store_id HAVING count(*) > 1)),
  (SELECT count(*) FROM tx WHERE store_id IS NULL OR store_id NOT IN
   (SELECT store_id FROM stores WHERE store_id IS NOT NULL))
UNION ALL SELECT 'date', 0, (SELECT count(*) FROM tx WHERE transaction_date IS NULL)"""
    ingest_rows = []
    for t in REPORT_ORDER:
        label = TABLE_LABELS[t]
        ingest_rows.append(f"SELECT '{label}' AS table_name, 'rows' AS check_name, count(*)::BIGINT AS value FROM {t}")
        ingest_rows.append(f"SELECT '{label}', 'missing_values', ({nulls(t)})::BIGINT FROM {t}")
        if t in ("customers", "stores"):
            ingest_rows.append(f"SELECT '{label}', 'invalid_dates', {bad_dates(DATE_COLUMNS[t][0])}::BIGINT FROM {t}")
    ingest = f"""
WITH d AS ({DEDUPLICATE_PURCHASES_SQL}),
r AS ({refs.replace(f"WITH d AS ({DEDUPLICATE_PURCHASES_SQL})", "")})
""" + "\nUNION ALL ".join(ingest_rows) + f"""
UNION ALL SELECT 'Transactions', 'duplicates_removed', (SELECT rows_removed FROM ({dup}))::BIGINT
UNION ALL SELECT 'Transactions', 'negative_amounts', (SELECT count(*) FROM d WHERE total_amount < 0)::BIGINT
UNION ALL SELECT 'Transactions', 'invalid_dates', (SELECT {bad_dates("transaction_date")} FROM d)::BIGINT
UNION ALL SELECT 'Transactions', 'invalid_' || reference || '_refs', invalid_references::BIGINT FROM r"""
    return missing, dup, negative, parse, refs, counts, profile, relation, ingest


(MISSING_VALUES_SQL, DUPLICATE_COUNT_SQL, NEGATIVE_AMOUNTS_SQL, PARSE_DATES_SQL,
 REFERENTIAL_INTEGRITY_SQL, TABLE_COUNTS_SQL, TRANSACTION_PROFILE_SQL, RELATIONSHIP_CHECK_SQL,
 RAW_INGEST_CHECK_SQL) = _reference_sql()
