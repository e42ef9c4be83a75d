"""starlens: sales analytics over a retail star schema, built on Spark DataFrames.

The star has one fact table (``fact_sales``, one row per order line) and two
dimensions (``dim_customers`` and ``dim_products``).  The library loads the
star from a raw CSV feed, profiles it, and answers the usual questions of a
sales team: headline measures, breakdowns by dimension, rankings, monthly and
yearly trends, running totals, period-over-period comparisons, segmentation,
share of total and two reusable per-customer and per-product reports.

Layout:

* ``starlens.schemas``    declared table schemas and text limits
* ``starlens.functions``  Column expressions with the warehouse's arithmetic
* ``starlens.sources``    reading the star and parsing the CSV feed
* ``starlens.operators``  reusable DataFrame -> DataFrame building blocks
* ``starlens.plans``      the named analyses, grouped by theme
* ``starlens.streaming``  incremental versions of ingest and key aggregates
* ``starlens.jobs``       one ``(spark, folder)`` entry point per analysis
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming", "jobs"]
