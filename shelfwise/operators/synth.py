"""Synthetic retail tables of any size, generated on the cluster.

Each table starts from ``spark.range`` and every attribute is a hashed draw
of (seed, attribute, row number), so the same parameters give the same rows
at any partitioning. Descriptive text (names, addresses, phones) is simple
placeholder text built from the row number.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.draws import uniform, uniform_int, weighted_choice
from shelfwise.operators.sampling import (
    format_key, integer_weights, popularity_weights, sample_foreign_key, seasonal_thinning,
)
from shelfwise.operators.transform import dimension, price_columns

# Loyalty tiers and their shares.
TIERS = ["Gold", "Silver", "Bronze", "Regular"]
TIER_WEIGHTS = [0.05, 0.15, 0.30, 0.50]
# Product categories, drawn uniformly; each has five subcategories.
CATEGORIES = ["Electronics", "Clothing", "Home & Garden", "Sports", "Books", "Toys",
              "Food & Beverage", "Health & Beauty", "Automotive", "Office Supplies"]
# Store regions, drawn uniformly, and store name suffixes.
REGIONS = ["North", "South", "East", "West", "Central"]
STORE_SUFFIXES = ["Mall", "Outlet", "Downtown", "Plaza"]
# Units per sale line 1-10 and their shares in percent.
QUANTITY_WEIGHTS = [50, 25, 12, 5, 3, 2, 1, 1, 0.5, 0.5]
# Discount percentages and their shares in percent.
DISCOUNTS = [0, 5, 10, 15, 20]
DISCOUNT_WEIGHTS = [60, 20, 10, 7, 3]
# Payment methods and their shares in percent.
PAYMENTS = ["Credit Card", "Debit Card", "Cash", "Mobile Payment"]
PAYMENT_WEIGHTS = [45, 30, 15, 10]

# Placeholder vocabulary for product names, towns and two-letter states.
ADJECTIVES = ["Classic", "Modern", "Smart", "Compact", "Deluxe", "Eco", "Ultra", "Prime"]
NOUNS = ["Set", "Kit", "Pack", "Model", "Edition", "Series", "Bundle", "Line"]
TOWNS = ["Ashford", "Brookvale", "Cedarton", "Dunmore", "Elmsworth", "Fairhaven", "Glenrock",
         "Harborview", "Ironwood", "Juniper Falls"]
STATES = ["AL", "AZ", "CA", "CO", "FL", "GA", "IL", "MA", "MI", "NC", "NY", "OH", "PA", "TX",
          "WA"]


def _pick(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.floor(u * F.lit(len(values))) + 1).cast("int"))


def _rows(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, int(n) + 1).withColumnRenamed("id", "_n")


def _as_of(as_of: str | date) -> Column:
    return F.lit(str(as_of)).cast("date")


def synth_customers(spark: SparkSession, n: int = 50000, seed: int = 42,
                    as_of: str | date = "2024-12-31") -> DataFrame:
    """Customer master: tiers by weight, registration within five years of ``as_of``."""
    k = F.col("_n")
    span = F.datediff(_as_of(as_of), F.add_months(_as_of(as_of), -60))
    return _rows(spark, n).select(
        format_key(k, "CUST", 6).alias("customer_id"),
        F.concat(F.lit("Customer "), k.cast("string")).alias("customer_name"),
        F.concat(F.lit("customer"), k.cast("string"), F.lit("@example.com")).alias("email"),
        F.format_string("555-%03d-%04d", uniform_int(seed, "area", 100, 1000, k),
                        uniform_int(seed, "line", 0, 10000, k)).alias("phone"),
        F.format_string("%d Main Street", uniform_int(seed, "house", 1, 10000, k)).alias("address"),
        _pick(TOWNS, uniform(seed, "city", k)).alias("city"),
        _pick(STATES, uniform(seed, "state", k)).alias("state"),
        F.format_string("%05d", uniform_int(seed, "zip", 0, 100000, k)).alias("zip_code"),
        F.date_sub(_as_of(as_of), F.floor(uniform(seed, "registered", k) * (span + 1)).cast("int"))
        .alias("registration_date"),
        weighted_choice(seed, "tier", TIERS, TIER_WEIGHTS, k).alias("customer_segment"),
    )


def synth_products(spark: SparkSession, n: int = 1000, seed: int = 42) -> DataFrame:
    """Product master: uniform categories, five subcategories each, prices in [5, 500)."""
    k = F.col("_n")
    category = _pick(CATEGORIES, uniform(seed, "category", k))
    base = F.lit(5.0) + uniform(seed, "price", k) * F.lit(495.0)
    return _rows(spark, n).select(
        k, category.alias("category"), base.alias("_base")).select(
        format_key(k, "PROD", 5).alias("product_id"),
        F.concat_ws(" ", _pick(ADJECTIVES, uniform(seed, "adjective", k)),
                    _pick(NOUNS, uniform(seed, "noun", k)),
                    F.split_part(F.col("category"), F.lit(" "), F.lit(1)), F.lit("Item")
                    ).alias("product_name"),
        "category",
        F.format_string("%s - Type %d", F.col("category"),
                        uniform_int(seed, "subcategory", 1, 6, k)).alias("subcategory"),
        F.format_string("Brand %03d", uniform_int(seed, "brand", 1, 201, k)).alias("brand"),
        F.round(F.col("_base"), 2).cast("decimal(18,2)").alias("unit_price"),
        F.round(F.col("_base") * F.lit(0.6), 2).cast("decimal(18,2)").alias("cost_price"),
        uniform_int(seed, "stock", 0, 1000, k).cast("int").alias("stock_quantity"),
        F.format_string("Supplier %03d", uniform_int(seed, "supplier", 1, 101, k)).alias("supplier"),
    )


def synth_stores(spark: SparkSession, n: int = 50, seed: int = 42,
                 as_of: str | date = "2024-12-31") -> DataFrame:
    """Store master: uniform regions, floor area 5,000-49,999, opened 1-10 years before ``as_of``."""
    k = F.col("_n")
    latest = F.add_months(_as_of(as_of), -12)
    earliest = F.add_months(_as_of(as_of), -120)
    span = F.datediff(latest, earliest)
    return _rows(spark, n).select(
        format_key(k, "STORE", 3).alias("store_id"),
        F.concat_ws(" ", _pick(TOWNS, uniform(seed, "town", k)),
                    _pick(STORE_SUFFIXES, uniform(seed, "suffix", k))).alias("store_name"),
        _pick(REGIONS, uniform(seed, "region", k)).alias("region"),
        _pick(TOWNS, uniform(seed, "store_city", k)).alias("city"),
        _pick(STATES, uniform(seed, "store_state", k)).alias("state"),
        uniform_int(seed, "size", 5000, 50000, k).cast("int").alias("store_size_sqft"),
        F.date_add(earliest, F.floor(uniform(seed, "opened", k) * (span + 1)).cast("int"))
        .alias("opening_date"),
        F.concat(F.lit("Manager "), k.cast("string")).alias("manager"),
    )


def synth_transactions(spark: SparkSession, customers: DataFrame, products: DataFrame,
                       stores: DataFrame, attempts: int = 500000, start: str = "2022-01-01",
                       end: str = "2024-12-31", seed: int = 42) -> DataFrame:
    """Sales feed keyed to the given masters.

    Attempt i gets a uniform date in [start, end); November and December
    attempts survive with probability 0.7, leaving gaps in the ids. Customers
    follow Pareto popularity, products Zipf popularity, stores are uniform.
    Prices are the products' list prices and amounts are priced exactly.
    """
    k = F.col("_n")
    days = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date"))
    lines = _rows(spark, attempts).withColumn(
        "transaction_date",
        F.date_add(F.lit(start).cast("date"), F.floor(uniform(seed, "date", k) * days).cast("int")))
    lines = seasonal_thinning(lines, "transaction_date", "_n", seed=seed)
    seconds = uniform_int(seed, "time", 8 * 3600, 22 * 3600, k)
    lines = lines.select(
        k, format_key(k, "TXN", 8).alias("transaction_id"), "transaction_date",
        F.format_string("%02d:%02d:%02d", (seconds / 3600).cast("int"),
                        ((seconds % 3600) / 60).cast("int"), (seconds % 60).cast("int"))
        .alias("transaction_time"),
        weighted_choice(seed, "quantity", list(range(1, 11)), QUANTITY_WEIGHTS, k)
        .cast("int").alias("quantity"),
        weighted_choice(seed, "discount", DISCOUNTS, DISCOUNT_WEIGHTS, k)
        .cast("int").alias("discount_percentage"),
        weighted_choice(seed, "payment", PAYMENTS, PAYMENT_WEIGHTS, k).alias("payment_method"),
    )
    cust_w = integer_weights(popularity_weights(dimension(customers, "customer_id", []),
                                                "customer_id", "pareto", 2.0, seed))
    prod_w = integer_weights(popularity_weights(dimension(products, "product_id", []),
                                                "product_id", "zipf", 1.5, seed))
    store_w = dimension(stores, "store_id", []).withColumn("_iw", F.lit(1).cast("long"))
    lines = sample_foreign_key(lines, "_n", cust_w, "id", "_iw", seed, "customer", "customer_id")
    lines = sample_foreign_key(lines, "_n", prod_w, "id", "_iw", seed, "product", "product_id")
    lines = sample_foreign_key(lines, "_n", store_w, "store_id", "_iw", seed, "store", "store_id")
    prices = dimension(products, "product_id", ["unit_price"])
    priced = lines.join(prices, "product_id").withColumns(price_columns())
    return priced.select(
        "transaction_id", "transaction_date", "transaction_time", "customer_id", "product_id",
        "store_id", "quantity", "unit_price", "gross_amount", "discount_percentage",
        "discount_amount", "net_amount", "tax_amount", "total_amount", "payment_method")


def _layout(df: DataFrame, n: int, rows_per_file: int = 1_000_000) -> DataFrame:
    """Partition by row-number ranges and sort, so the written files are the
    same bytes whatever the partitioning of the plan that produced them."""
    files = max(1, -(-int(n) // rows_per_file))
    return df.repartition(files, F.floor((F.col("_n") - 1) * F.lit(files) / F.lit(max(n, 1)))) \
        .sortWithinPartitions("_n").drop("_n")


def generate_raw_tables(spark: SparkSession, root: str, customers: int = 50000,
                        products: int = 1000, stores: int = 50, attempts: int = 500000,
                        seed: int = 42, as_of: str | date = "2024-12-31") -> DataFrame:
    """Generate the four raw tables and write them as headered CSV under ``root``.

    Returns (table_name, row_count) counted from the written datasets.
    """
    from shelfwise.sources.csv import read_csv, write_csv

    cust = synth_customers(spark, customers, seed, as_of)
    prod = synth_products(spark, products, seed)
    shop = synth_stores(spark, stores, seed, as_of)
    tx = synth_transactions(spark, cust, prod, shop, attempts, seed=seed)
    keyed = {
        "customers": (cust.withColumn("_n", F.substring("customer_id", 5, 40).cast("long")), customers),
        "products": (prod.withColumn("_n", F.substring("product_id", 5, 40).cast("long")), products),
        "stores": (shop.withColumn("_n", F.substring("store_id", 6, 40).cast("long")), stores),
        "transactions": (tx.withColumn("_n", F.substring("transaction_id", 4, 40).cast("long")),
                         attempts),
    }
    parts = []
    for name, (df, n) in keyed.items():
        path = f"{root.rstrip('/')}/{name}"
        table = _layout(df, n)
        write_csv(table, path)
        parts.append(read_csv(spark, path, table.schema).agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                         "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
