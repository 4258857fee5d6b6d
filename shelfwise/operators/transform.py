"""Cleaning and enrichment: from the raw feed to the loaded warehouse tables.

* ``dimension``: first row per id of a master table (products, stores, customers).
* ``lookup_price`` and ``price_lines``: list price per line and exact repricing.
* ``add_calendar``: parsed date, timestamp and calendar columns.
* ``clean_transactions``: the loaded transactions table (deduplicated,
  parsed, calendar, cost and profit).
* ``customer_lifetime`` and ``enrich_customers``: the loaded customers table.
* ``fact_sales``: the denormalised star-schema fact, orphans kept.

Joins to a master are plain equi-joins on the key: Spark broadcasts the
master when its measured size is small, and otherwise sort-merges with AQE
splitting a hot key (the guest account, a best-selling product).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import calendar_columns, parse_date, parse_datetime
from shelfwise.functions.money import MONEY, hundred, money, pct
from shelfwise.operators.dedup import first_per_key
from shelfwise.sources.raw import ORDER_COLUMNS, strip_order

TAX_RATE = Decimal("0.08")

CLEAN_COLUMNS = [
    "transaction_id", "transaction_date", "transaction_time", "customer_id", "product_id",
    "store_id", "quantity", "unit_price", "gross_amount", "discount_percentage",
    "discount_amount", "net_amount", "tax_amount", "total_amount", "payment_method",
    "transaction_datetime", "year", "month", "quarter", "day_of_week", "week_of_year",
    "cost_price", "cost_total", "profit", "profit_margin",
]

FACT_COLUMNS = [
    "transaction_date", "year", "month", "quarter", "day_of_week", "customer_id",
    "customer_segment", "customer_city", "customer_state", "product_id", "category",
    "subcategory", "brand", "store_id", "region", "store_city", "quantity", "gross_amount",
    "discount_amount", "net_amount", "tax_amount", "total_amount", "profit", "profit_margin",
    "payment_method",
]

PRODUCT_ATTRIBUTES = ["category", "subcategory", "brand"]

CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "address", "city", "state", "zip_code",
    "registration_date", "customer_segment", "total_purchases", "lifetime_value",
    "first_purchase", "last_purchase", "customer_tenure_days",
]


def dimension(master: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """First row per non-null key of a master table, in arrival order.

    ``columns`` prunes the output (the key is always kept) so a join reads
    and shuffles only what it needs. The result is an aggregation on the
    key, so Spark knows the key is unique and removes a left join to the
    dimension from any query that uses none of its columns.
    """
    wanted = master.columns if columns is None else columns
    cols = [key] + [c for c in wanted if c != key and c not in ORDER_COLUMNS]
    present = [c for c in ORDER_COLUMNS if c in master.columns]
    slim = master.filter(F.col(key).isNotNull()).select(*cols, *present)
    if len(present) < len(ORDER_COLUMNS):
        # A table without arrival order (a generated one): the lowest row wins.
        return first_per_key(slim.select(*cols), [key], cols[1:] or [key])
    # Rebalancing leaves the joins to shuffle both sides themselves, which lets
    # Spark split a hot key (the guest account, a best-selling product).
    return strip_order(first_per_key(slim, [key], as_aggregate=True)).hint("rebalance")


def lookup_price(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Each purchase line with its product's current list price (null if unknown)."""
    prices = dimension(products, "product_id", ["unit_price"]).withColumnRenamed(
        "unit_price", "list_price")
    return purchases.select(
        "transaction_id", "product_id", "quantity", F.col("unit_price").alias("charged_price")
    ).join(prices, "product_id", "left").select(
        "transaction_id", "product_id", "quantity", "charged_price", "list_price")


def price_columns(price: str = "unit_price", quantity: str = "quantity",
                  discount_pct: str = "discount_percentage",
                  tax_rate: Decimal = TAX_RATE) -> dict[str, object]:
    """Exact amounts from price, quantity and discount; each step rounds to cents."""
    gross = money(F.col(price) * F.col(quantity))
    discount = money(gross * F.col(discount_pct) / hundred())
    net = (gross - discount).cast(MONEY)
    tax = money(net * F.lit(tax_rate))
    total = (net + tax).cast(MONEY)
    return {"gross_amount": gross, "discount_amount": discount, "net_amount": net,
            "tax_amount": tax, "total_amount": total}


def price_lines(purchases: DataFrame, tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """Recomputed amounts per line and whether all five stored amounts agree."""
    amounts = price_columns(tax_rate=tax_rate)
    names = list(amounts)
    recomputed = purchases.select(
        "transaction_id", *[F.col(n).alias(f"_stored_{n}") for n in names],
        *[expr.alias(n) for n, expr in amounts.items()])
    agree = F.lit(True)
    for n in names:
        agree = agree & F.col(n).eqNullSafe(F.col(f"_stored_{n}"))
    return recomputed.select("transaction_id", *names, agree.alias("amounts_match"))


def add_timestamp(df: DataFrame, date: str = "transaction_date",
                  time: str = "transaction_time") -> DataFrame:
    """Add ``transaction_datetime``: the sale date (text or date) joined with its time.

    Null when either part is missing or invalid.
    """
    day = F.col(date) if dict(df.dtypes)[date] == "date" else parse_date(date)
    return df.withColumn("transaction_datetime", parse_datetime(day, time))


def add_calendar(purchases: DataFrame) -> DataFrame:
    """Every purchase row with its parsed sale date, timestamp and calendar columns."""
    dated = purchases.select(
        "transaction_id", parse_date("transaction_date").alias("sale_date"), "transaction_time")
    return dated.select(
        "transaction_id", "sale_date",
        parse_datetime("sale_date", "transaction_time").alias("transaction_datetime"),
        *[c.alias(n) for n, c in calendar_columns("sale_date").items()],
    ).select("transaction_id", "sale_date", "transaction_datetime", "year", "month", "quarter",
             "day_of_week", "week_of_year")


def deduplicate_purchases(purchases: DataFrame, keys: Sequence[str] = ("transaction_id",),
                          order_by: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One purchase row per id: the first received. Null ids form one group."""
    return first_per_key(purchases, keys, order_by)


def enrich_lines(lines: DataFrame, products: DataFrame,
                 product_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicated sale lines with parsed dates, calendar, cost, profit and any
    extra product attributes, all from one join to the product master."""
    lines = lines.withColumn("transaction_date", parse_date("transaction_date"))
    lines = lines.withColumns({
        "transaction_datetime": parse_datetime("transaction_date", "transaction_time"),
        **calendar_columns("transaction_date"),
    })
    wanted = ["cost_price", *[c for c in product_columns if c != "cost_price"]]
    prods = dimension(products, "product_id", wanted)
    lines = lines.join(prods, "product_id", "left")
    cost_total = money(F.col("cost_price") * F.col("quantity"))
    profit = (F.col("net_amount") - F.col("cost_total")).cast(MONEY)
    lines = lines.withColumn("cost_total", cost_total).withColumn("profit", profit)
    return lines.withColumn("profit_margin", pct(F.col("profit"), F.col("net_amount")))


def _loaded_lines(purchases: DataFrame, products: DataFrame,
                  product_columns: Sequence[str] = ()) -> DataFrame:
    lines = deduplicate_purchases(purchases.filter(F.col("transaction_id").isNotNull()))
    return enrich_lines(strip_order(lines), products, product_columns)


def clean_transactions(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """The loaded transactions table: one row per distinct non-null transaction_id."""
    return _loaded_lines(purchases, products).select(*CLEAN_COLUMNS)


def add_profit(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Cost total, profit and margin on net per deduplicated transaction."""
    return clean_transactions(purchases, products).select(
        "transaction_id", "product_id", "quantity", "net_amount", "cost_price", "cost_total",
        "profit", "profit_margin")


def customer_lifetime(transactions: DataFrame, known_only: bool = True) -> DataFrame:
    """Per customer_id: purchases, lifetime value, first and last date, tenure.

    Without ``known_only`` the sales without a customer id form one more row.
    """
    return (
        (transactions.filter(F.col("customer_id").isNotNull()) if known_only else transactions)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_purchases"),
            money(F.sum("total_amount")).alias("lifetime_value"),
            F.min("transaction_date").alias("first_purchase"),
            F.max("transaction_date").alias("last_purchase"),
        )
        .withColumn("customer_tenure_days", F.datediff("last_purchase", "first_purchase"))
    )


def load_customers(customers: DataFrame) -> DataFrame:
    """First row per customer_id with registration_date parsed (null if bad)."""
    return dimension(customers, "customer_id").withColumn(
        "registration_date", parse_date("registration_date"))


def enrich_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every master customer with lifetime columns; non-buyers get 0 and nulls."""
    return add_lifetime(customers, customer_lifetime(transactions))


def add_lifetime(customers: DataFrame, lifetime: DataFrame) -> DataFrame:
    """``enrich_customers`` from lifetime figures at hand."""
    return (
        load_customers(customers).join(lifetime, "customer_id", "left")
        .withColumns({
            "total_purchases": F.coalesce("total_purchases", F.lit(0).cast("long")),
            "lifetime_value": F.coalesce("lifetime_value", F.lit(0).cast(MONEY)),
        })
        .select(*CUSTOMER_COLUMNS)
    )


def fact_sales(purchases: DataFrame, customers: DataFrame, products: DataFrame,
               stores: DataFrame) -> DataFrame:
    """Each loaded transaction with customer, product and store attributes.

    Left joins keep orphans, whose attributes are null. The product
    attributes ride on the same join that brings the cost price.
    """
    return _with_parties(_loaded_lines(purchases, products, PRODUCT_ATTRIBUTES), customers, stores)


def fact_of_transactions(transactions: DataFrame, customers: DataFrame, products: DataFrame,
                         stores: DataFrame) -> DataFrame:
    """``fact_sales`` from loaded transactions, for jobs that have them written already."""
    prods = dimension(products, "product_id", PRODUCT_ATTRIBUTES)
    return _with_parties(transactions.join(prods, "product_id", "left"), customers, stores)


def _with_parties(lines: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    cust =dimension(customers, "customer_id", ["customer_segment", "city", "state"]).select(
        "customer_id", "customer_segment", F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"))
    shops = dimension(stores, "store_id", ["region", "city"]).select(
        "store_id", "region", F.col("city").alias("store_city"))
    return (
        lines.join(cust, "customer_id", "left")
        .join(shops, "store_id", "left")
        .select(*FACT_COLUMNS)
    )


# Reference SQL (DuckDB) for tests: the loaded tables as common table
# expressions over the raw tables ``purchases``, ``customers``, ``products``
# and ``stores``. ``row_number() OVER ()`` numbers rows in file order.
# Queries append their own SELECT after ``LOADED_TABLES_SQL``.

def _first_rows_sql(table: str, key: str) -> str:
    return (f"(SELECT * EXCLUDE (_ord) FROM (SELECT *, row_number() OVER () AS _ord FROM {table}) "
            f"WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _ord) = 1)")


DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "THEN try_strptime({c}, '%Y-%m-%d')::DATE END")

LOADED_TABLES_SQL = f"""
WITH
dedup AS (
  SELECT * EXCLUDE (_ord) FROM (SELECT *, row_number() OVER () AS _ord FROM purchases)
  WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ord) = 1),
prod AS {_first_rows_sql("products", "product_id")},
cust0 AS {_first_rows_sql("customers", "customer_id")},
shop AS {_first_rows_sql("stores", "store_id")},
tx0 AS (
  SELECT d.*, {DATE_SQL.format(c="d.transaction_date")} AS _date, prod.cost_price AS _cost,
         prod.category AS _category, prod.subcategory AS _subcategory, prod.brand AS _brand
  FROM dedup d LEFT JOIN prod ON d.product_id = prod.product_id),
tx1 AS (
  SELECT *, (_cost * quantity)::DECIMAL(18,2) AS _cost_total,
         (net_amount - (_cost * quantity))::DECIMAL(18,2) AS _profit FROM tx0),
tx AS (
  SELECT transaction_id, _date AS transaction_date, transaction_time, customer_id, product_id,
    store_id, quantity, unit_price, gross_amount, discount_percentage, discount_amount,
    net_amount, tax_amount, total_amount, payment_method,
    CASE WHEN _date IS NOT NULL AND
              regexp_full_match(transaction_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN _date + transaction_time::TIME END AS transaction_datetime,
    year(_date)::INT AS year, month(_date)::INT AS month, quarter(_date)::INT AS quarter,
    dayname(_date) AS day_of_week, weekofyear(_date)::INT AS week_of_year,
    _cost AS cost_price, _cost_total AS cost_total, _profit AS profit,
    CASE WHEN net_amount <> 0 THEN
      (sign(_profit) * sign(net_amount) * ((2 * abs((_profit * 100)::HUGEINT) * 10000
        + abs((net_amount * 100)::HUGEINT)) // (2 * abs((net_amount * 100)::HUGEINT)))
      )::DECIMAL(38,0) / 100 END::DECIMAL(18,2) AS profit_margin,
    _category, _subcategory, _brand
  FROM tx1),
lifetime AS (
  SELECT customer_id, count(*) AS total_purchases, sum(total_amount)::DECIMAL(18,2) AS lifetime_value,
         min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
         (max(transaction_date) - min(transaction_date))::INT AS customer_tenure_days
  FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id),
cust AS (
  SELECT c.customer_id, customer_name, email, phone, address, city, state, zip_code,
    {DATE_SQL.format(c="c.registration_date")} AS registration_date, customer_segment,
    coalesce(l.total_purchases, 0) AS total_purchases,
    coalesce(l.lifetime_value, 0)::DECIMAL(18,2) AS lifetime_value,
    l.first_purchase, l.last_purchase, l.customer_tenure_days
  FROM cust0 c LEFT JOIN lifetime l ON c.customer_id = l.customer_id),
fact AS (
  SELECT t.transaction_date, t.year, t.month, t.quarter, t.day_of_week, t.customer_id,
    c.customer_segment, c.city AS customer_city, c.state AS customer_state, t.product_id,
    t._category AS category, t._subcategory AS subcategory, t._brand AS brand, t.store_id,
    s.region, s.city AS store_city, t.quantity, t.gross_amount, t.discount_amount,
    t.net_amount, t.tax_amount, t.total_amount, t.profit, t.profit_margin, t.payment_method
  FROM tx t LEFT JOIN cust0 c ON t.customer_id = c.customer_id
            LEFT JOIN shop s ON t.store_id = s.store_id)
"""

CLEAN_TRANSACTIONS_SQL = LOADED_TABLES_SQL + "SELECT * EXCLUDE (_category, _subcategory, _brand) FROM tx"
FACT_SALES_SQL = LOADED_TABLES_SQL + "SELECT * FROM fact"
ENRICH_CUSTOMERS_SQL = LOADED_TABLES_SQL + "SELECT * FROM cust"
CUSTOMER_LIFETIME_SQL = LOADED_TABLES_SQL + "SELECT * FROM lifetime"
ADD_PROFIT_SQL = LOADED_TABLES_SQL + (
    "SELECT transaction_id, product_id, quantity, net_amount, cost_price, cost_total, profit, "
    "profit_margin FROM tx")
DEDUPLICATE_PURCHASES_SQL = """
SELECT * EXCLUDE (_ord) FROM (SELECT *, row_number() OVER () AS _ord FROM purchases)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ord) = 1
"""
LOOKUP_PRICE_SQL = f"""
SELECT p.transaction_id, p.product_id, p.quantity, p.unit_price AS charged_price,
       d.unit_price AS list_price
FROM purchases p LEFT JOIN {_first_rows_sql("products", "product_id")} d
  ON p.product_id = d.product_id
"""
PRICE_LINES_SQL = """
WITH g AS (SELECT *, round(unit_price * quantity, 2)::DECIMAL(18,2) AS g FROM purchases),
d AS (SELECT *, round((g * discount_percentage) * 0.01, 2)::DECIMAL(18,2) AS d FROM g),
n AS (SELECT *, (g - d)::DECIMAL(18,2) AS n FROM d),
t AS (SELECT *, round(n * 0.08, 2)::DECIMAL(18,2) AS t FROM n)
SELECT transaction_id, g AS gross_amount, d AS discount_amount, n AS net_amount,
       t AS tax_amount, (n + t)::DECIMAL(18,2) AS total_amount,
       (g = gross_amount AND d = discount_amount AND n = net_amount AND t = tax_amount
        AND (n + t) = total_amount) AS amounts_match
FROM t
"""
ADD_CALENDAR_SQL = f"""
WITH p AS (SELECT transaction_id, transaction_time,
                  {DATE_SQL.format(c="transaction_date")} AS sale_date FROM purchases)
SELECT transaction_id, sale_date,
  CASE WHEN sale_date IS NOT NULL AND
            regexp_full_match(transaction_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
       THEN sale_date + transaction_time::TIME END AS transaction_datetime,
  year(sale_date)::INT AS year, month(sale_date)::INT AS month,
  quarter(sale_date)::INT AS quarter, dayname(sale_date) AS day_of_week,
  weekofyear(sale_date)::INT AS week_of_year
FROM p
"""
