"""shelfwise: retail sales analytics on Spark.

Checks and cleans the raw sales feed and its customer, product and store
masters, builds a star-schema warehouse, and answers the commercial
questions a retail chain asks of it (revenue trends, growth, seasonality,
product, category and regional performance, RFM customer segments), plus
BI extracts, streaming ingestion and reproducible synthetic tables.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
