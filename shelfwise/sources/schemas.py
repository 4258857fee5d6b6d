"""Fixed schemas of the four raw tables.

Keys, dates, times and zip codes are text as received; money is exact
decimal. Nothing is inferred, so a zip code keeps its leading zeros.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

MONEY_TYPE = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PURCHASES = _schema(
    ("transaction_id", StringType()),
    ("transaction_date", StringType()),
    ("transaction_time", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("store_id", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY_TYPE),
    ("gross_amount", MONEY_TYPE),
    ("discount_percentage", IntegerType()),
    ("discount_amount", MONEY_TYPE),
    ("net_amount", MONEY_TYPE),
    ("tax_amount", MONEY_TYPE),
    ("total_amount", MONEY_TYPE),
    ("payment_method", StringType()),
)

CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip_code", StringType()),
    ("registration_date", StringType()),
    ("customer_segment", StringType()),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("brand", StringType()),
    ("unit_price", MONEY_TYPE),
    ("cost_price", MONEY_TYPE),
    ("stock_quantity", IntegerType()),
    ("supplier", StringType()),
)

STORES = _schema(
    ("store_id", StringType()),
    ("store_name", StringType()),
    ("region", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("store_size_sqft", IntegerType()),
    ("opening_date", StringType()),
    ("manager", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "purchases": PURCHASES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "stores": STORES,
}

# Report names of the raw tables, as the quality checks label them.
TABLE_LABELS = {
    "customers": "Customers",
    "products": "Products",
    "stores": "Stores",
    "purchases": "Transactions",
}

# Key column of each raw table.
KEYS = {
    "purchases": "transaction_id",
    "customers": "customer_id",
    "products": "product_id",
    "stores": "store_id",
}
