"""Stored tables that dashboards read instead of the star: one wide table and one cube.

``sales_mart`` has every order line once, with attributes of its customer and
product; ``sales_cube`` has totals for every combination of year, country and
category and all their subtotals.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.lookup import attach
from starlens.plans import warehouse
from starlens.sources import Star


def surviving_rows(dim: DataFrame, key: str, newest_by: str) -> DataFrame:
    """One row per key of a dimension: the newest, NULL dates being oldest, then the first by all columns.

    The smallest struct is found with partial results per task, so a key
    repeated very often is no obstacle.
    """
    age = F.coalesce(-F.unix_date(newest_by), F.lit(2**31 - 1))
    return (dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key"))
            .agg(F.min(F.struct(age.alias("__age"), *dim.columns)).alias("__row"))
            .select(*[F.col("__row")[c].alias(c) for c in dim.columns]))


def standard_spelling(rows: DataFrame, column: str, dim: DataFrame) -> DataFrame:
    """``rows`` with ``column`` trimmed and in the spelling that most rows of ``dim`` use, whatever its case."""
    trimmed = F.trim(column)
    counts = dim.where(F.col(column).isNotNull()).groupBy(trimmed.alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    common = (counts.groupBy(F.lower("spelling").alias("__folded"))
              .agg(F.min(F.struct((-F.col("n")).alias("n"), "spelling")).alias("__common")))
    joined = rows.join(common, F.lower(trimmed) == F.col("__folded"), "left")
    return joined.select(*[F.col("__common.spelling").alias(c) if c == column else F.col(c) for c in rows.columns])


def sales_mart(star: Star) -> DataFrame:
    """Every order line once, with its customer's country, gender and birthdate and its product's attributes.

    Dimensions are reduced to one row per key and their spelling settled before
    the lookups, so the order lines are only joined and pass the customers without
    being sorted; adaptive execution splits the partitions of hot keys.
    """
    customers = standard_spelling(surviving_rows(star.customers, "customer_key", "create_date"), "country",
                                  star.customers)
    products = standard_spelling(surviving_rows(star.products, "product_key", "start_date"), "category", star.products)
    lines = attach(star.sales, customers.hint("shuffle_hash"), "customer_key", ["country", "gender", "birthdate"])
    return attach(lines, products, "product_key", ["product_name", "category", "subcategory", "cost"])


def sales_mart_build(star: Star, db: str = "gold") -> DataFrame:
    """Store the wide table as ``<db>.sales_mart``, replacing it once complete; return it."""
    warehouse.ensure_database(star.sales.sparkSession, db)
    return warehouse.refresh_table(sales_mart(star), f"{db}.sales_mart")


CUBE = {"order_year": "all_years", "country": "all_countries", "category": "all_categories"}


def _rollups(cell: Column) -> Column:
    """The eight cells of the cube that a (year, country, category) cell adds to."""
    return F.array(*[F.struct(
        *[F.when(F.lit(not all_), cell[c]).alias(c) for c, all_ in zip(CUBE, alls)],
        *[F.lit(all_).alias(flag) for flag, all_ in zip(CUBE.values(), alls)])
        for alls in product((False, True), repeat=len(CUBE))])


def _members_per_cell(lines: DataFrame, member: str, total: str) -> DataFrame:
    """Distinct values of ``member`` in every cell of the cube.

    A member's cells are gathered first (a few for most, and never more than the
    cube has), so each member is counted once per cell and nothing needs sorting
    out afterwards.
    """
    members = (lines.where(F.col(member).isNotNull()).groupBy(member)
               .agg(F.collect_set(F.struct(*CUBE)).alias("cells")))
    cells = F.array_distinct(F.flatten(F.transform("cells", _rollups)))
    return (members.select(F.explode(cells).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias(total))
            .select("cell.*", total))


def cube_lines(star: Star) -> DataFrame:
    """Dated order lines with their year, country and category; they pass the customers without being sorted."""
    sales = star.sales.where(F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("order_year"), "order_number", "customer_key", "product_key", "sales_amount", "quantity")
    lines = attach(sales, star.products, "product_key", ["category"])
    return attach(lines, star.customers.hint("shuffle_hash"), "customer_key", ["country"]).drop("product_key")


def sales_cube(star: Star) -> DataFrame:
    """Sales, units, orders and buyers for all combinations of year, country and category, with subtotals.

    Order lines are looked up once into a checkpoint; sums are rolled up from the
    finest cells, distinct orders and customers from the cells that each of them
    touches.
    """
    lines = cube_lines(star).checkpoint()
    finest = lines.groupBy(*CUBE).agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
    totals = [F.sum("total_sales").alias("total_sales"), F.sum("total_quantity").alias("total_quantity")]
    rolled = finest.select(F.explode(_rollups(F.struct(*CUBE))).alias("cell"), "total_sales", "total_quantity")
    parts = (rolled.select("cell.*", "total_sales", "total_quantity")
             .unionByName(_members_per_cell(lines, "order_number", "total_orders"), allowMissingColumns=True)
             .unionByName(_members_per_cell(lines, "customer_key", "total_customers"), allowMissingColumns=True))
    return parts.groupBy(*CUBE, *CUBE.values()).agg(
        *totals, *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total_orders", "total_customers")])


def sales_cube_build(star: Star, db: str = "gold") -> DataFrame:
    """Store the cube as ``<db>.sales_cube``, replacing earlier contents; return it."""
    warehouse.ensure_database(star.sales.sparkSession, db)
    return warehouse.refresh_table(sales_cube(star), f"{db}.sales_cube")


def _survivor_sql(table: str, key: str, newest_by: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in columns)
    return (f"SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY ROW_NUMBER() OVER "
            f"(PARTITION BY {key} ORDER BY {newest_by} DESC NULLS LAST, {order}) = 1")


def _spelling_sql(table: str, column: str) -> str:
    return (f"SELECT TRIM({column}) AS spelling FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 QUALIFY ROW_NUMBER() "
            f"OVER (PARTITION BY LOWER(spelling) ORDER BY COUNT(*) DESC, spelling) = 1")


SALES_MART_BUILD_SQL = f"""
WITH c AS ({_survivor_sql("dim_customers", "customer_key", "create_date",
                          ["customer_id", "customer_number", "first_name", "last_name", "country", "marital_status",
                           "gender", "birthdate"])}),
p AS ({_survivor_sql("dim_products", "product_key", "start_date",
                     ["product_id", "product_number", "product_name", "category_id", "category", "subcategory",
                      "maintenance", "cost", "product_line"])}),
countries AS ({_spelling_sql("dim_customers", "country")}), categories AS ({_spelling_sql("dim_products", "category")})
SELECT f.*, countries.spelling AS country, c.gender, c.birthdate, p.product_name, categories.spelling AS category,
       p.subcategory, p.cost
FROM fact_sales f LEFT JOIN c USING (customer_key) LEFT JOIN p USING (product_key)
LEFT JOIN countries ON LOWER(TRIM(c.country)) = LOWER(countries.spelling)
LEFT JOIN categories ON LOWER(TRIM(p.category)) = LOWER(categories.spelling)
"""

SALES_CUBE_BUILD_SQL = """
SELECT CAST(YEAR(f.order_date) AS INTEGER) AS order_year, c.country, p.category,
       GROUPING(YEAR(f.order_date)) = 1 AS all_years, GROUPING(c.country) = 1 AS all_countries,
       GROUPING(p.category) = 1 AS all_categories, CAST(SUM(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity, COUNT(DISTINCT f.order_number) AS total_orders,
       COUNT(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) LEFT JOIN dim_products p USING (product_key)
WHERE f.order_date IS NOT NULL GROUP BY CUBE (YEAR(f.order_date), c.country, p.category)
"""
