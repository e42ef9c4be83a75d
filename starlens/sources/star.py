"""Reading the three star tables into DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens import schemas

Table = DataFrame | Callable[[], DataFrame]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    Casting to the type a column already has is removed by the optimizer, so
    this costs nothing for well-typed input.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one star table stored as ``<folder>/<name>.parquet``."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    schema = schemas.STAR.get(name)
    return conform(df, schema) if schema is not None else df


class Star:
    """The sales star: order lines plus the customer and product dimensions.

    Each table is a DataFrame or a function that opens it; tables that an
    analysis does not use are never opened.
    """

    def __init__(self, sales: Table, customers: Table, products: Table):
        self._tables = {"fact_sales": sales, "dim_customers": customers, "dim_products": products}
        self._open: dict[str, DataFrame] = {}

    def _raw(self, name: str) -> DataFrame:
        if name not in self._open:
            table = self._tables[name]
            self._open[name] = table if isinstance(table, DataFrame) else table()
        return self._open[name]

    def table(self, name: str) -> DataFrame:
        """One table with its declared columns and types."""
        return conform(self._raw(name), schemas.STAR[name])

    def stored_types(self, name: str) -> dict[str, T.DataType]:
        """Types of one table's columns as they are stored."""
        return {f.name: f.dataType for f in self._raw(name).schema.fields}

    @property
    def sales(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_products")

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self._tables}


def read_star(spark: SparkSession, folder: str) -> Star:
    """``fact_sales``, ``dim_customers`` and ``dim_products`` of a folder of Parquet tables."""
    def table(name: str) -> Table:
        return lambda: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

    return Star(table("fact_sales"), table("dim_customers"), table("dim_products"))


def read_catalog_star(spark: SparkSession, db: str = "gold") -> Star:
    """The star as stored in a catalog namespace, e.g. after a warehouse build."""
    def table(name: str) -> Table:
        return lambda: spark.table(f"{db}.{name}")

    return Star(table("fact_sales"), table("dim_customers"), table("dim_products"))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw CSV feed table ``load_lines`` (one row per physical line)."""
    df = spark.read.parquet(os.path.join(folder, "load_lines.parquet"))
    return conform(df, schemas.FEED)
