"""The warehouse of one data set: raw tables in, five loaded tables out.

``Warehouse`` holds lazily built DataFrames; nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import transform as T
from shelfwise.plans.checkpoints import write_intermediate
from shelfwise.sources.raw import RawTables, load_raw


class Warehouse:
    """Loaded transactions, customers, products, stores and the sales fact."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        #: Whether the transactions are written, so that other tables should start from them.
        self.cleaned = False

    @classmethod
    def open(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "Warehouse":
        return cls(load_raw(spark, folder, fmt))

    @cached_property
    def transactions(self) -> DataFrame:
        return T.clean_transactions(self.raw.purchases, self.raw.products)

    @cached_property
    def customers(self) -> DataFrame:
        return T.enrich_customers(self.raw.customers, self.transactions)

    @cached_property
    def products(self) -> DataFrame:
        return T.dimension(self.raw.products, "product_id")

    @cached_property
    def stores(self) -> DataFrame:
        return T.dimension(self.raw.stores, "store_id").withColumn(
            "opening_date", T.parse_date("opening_date"))

    @cached_property
    def fact_sales(self) -> DataFrame:
        if self.cleaned:
            return T.fact_of_transactions(self.transactions, self.raw.customers, self.raw.products,
                                          self.raw.stores)
        return T.fact_sales(self.raw.purchases, self.raw.customers, self.raw.products,
                            self.raw.stores)

    def materialized(self, names: tuple[str, ...] = ("transactions", "fact_sales", "products")
                     ) -> "Warehouse":
        """A copy whose loaded tables are written once to the checkpoint folder.

        Jobs that run many queries over the same tables (the report, the
        chart data) use it so cleaning and joins run once, not per query.
        Tables named after the transactions are made from the written ones.
        """
        frozen = Warehouse(self.raw)
        for name in names:
            frozen.__dict__[name] = write_intermediate(getattr(frozen, name), name)
            frozen.cleaned |= name == "transactions"
        return frozen

    def starting_from(self, transactions: DataFrame) -> "Warehouse":
        """A copy whose other tables are made from transactions that are written already."""
        loaded = Warehouse(self.raw)
        loaded.__dict__["transactions"], loaded.cleaned = transactions, True
        return loaded

    def tables(self) -> dict[str, DataFrame]:
        return {
            "transactions": self.transactions,
            "customers": self.customers,
            "products": self.products,
            "stores": self.stores,
            "fact_sales": self.fact_sales,
        }
