"""Declared schemas of the star tables and of the raw CSV feed.

Every column is nullable and no key is enforced.  Text columns are declared
with a maximum length of 50 characters; the limit is kept as column metadata
so that profiling can report it and the CSV loader can enforce it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared maximum length of every text column of the star.
TEXT_LIMIT = 50

# Inclusive range of the quantity column (an unsigned byte in the source system).
QUANTITY_RANGE = (0, 255)


def _text(name: str) -> T.StructField:
    return T.StructField(name, T.StringType(), True, {"max_length": TEXT_LIMIT})


def _field(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


CUSTOMERS = T.StructType([
    _field("customer_key", T.LongType()),
    _field("customer_id", T.LongType()),
    _text("customer_number"),
    _text("first_name"),
    _text("last_name"),
    _text("country"),
    _text("marital_status"),
    _text("gender"),
    _field("birthdate", T.DateType()),
    _field("create_date", T.DateType()),
])

PRODUCTS = T.StructType([
    _field("product_key", T.LongType()),
    _field("product_id", T.LongType()),
    _text("product_number"),
    _text("product_name"),
    _text("category_id"),
    _text("category"),
    _text("subcategory"),
    _text("maintenance"),
    _field("cost", T.IntegerType()),
    _text("product_line"),
    _field("start_date", T.DateType()),
])

SALES = T.StructType([
    _text("order_number"),
    _field("product_key", T.LongType()),
    _field("customer_key", T.LongType()),
    _field("order_date", T.DateType()),
    _field("shipping_date", T.DateType()),
    _field("due_date", T.DateType()),
    _field("sales_amount", T.IntegerType()),
    _field("quantity", T.ShortType()),
    _field("price", T.IntegerType()),
])

# The raw feed: one row per physical line of a delivered CSV file.
FEED = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_number", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])

# Star table name -> schema, in the order the warehouse builds them.
STAR = {
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "fact_sales": SALES,
}


def max_length(field: T.StructField) -> int | None:
    """Declared text length of a column, or None for non-text columns."""
    return field.metadata.get("max_length") if isinstance(field.dataType, T.StringType) else None
