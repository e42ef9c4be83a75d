"""Measures, magnitude and ranking analyses of the star.

Single measures are global aggregates (one row, even on empty input);
magnitude analyses group by a dimension attribute after a left lookup, so
lines of unknown products or customers form one NULL group; rankings group
products by name, so different keys sharing a name merge.

Each analysis is a function of a ``Star``.  Next to most of them stands the
same question in DuckDB SQL over tables named ``fact_sales``,
``dim_customers`` and ``dim_products``; the test suite runs both and
compares the answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions import int_avg
from starlens.operators import aggregate_by_dimension, global_ranks, measure, rank_at_most, top_n
from starlens.sources import Star

# ---------------------------------------------------------------------------
# Single measures


def total_sales(star: Star) -> DataFrame:
    """Sum of ``sales_amount`` over every line, as a 64-bit integer."""
    return star.sales.agg(F.sum("sales_amount").alias("total_sales"))


TOTAL_SALES_SQL = "SELECT CAST(SUM(sales_amount) AS BIGINT) AS total_sales FROM fact_sales"


def total_quantity(star: Star) -> DataFrame:
    """Sum of ``quantity`` over every line."""
    return star.sales.agg(F.sum("quantity").alias("total_quantity"))


TOTAL_QUANTITY_SQL = "SELECT CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM fact_sales"


def avg_price(star: Star) -> DataFrame:
    """Unweighted mean unit price over the lines, truncated toward zero."""
    return star.sales.agg(int_avg("price").alias("avg_price"))


AVG_PRICE_SQL = """
SELECT CAST(SUM(price) // NULLIF(COUNT(price), 0) AS BIGINT) AS avg_price
FROM fact_sales
"""


def order_line_count(star: Star) -> DataFrame:
    """Lines that carry an order number (lines, not orders)."""
    return star.sales.agg(F.count("order_number").alias("total_orders"))


ORDER_LINE_COUNT_SQL = "SELECT COUNT(order_number) AS total_orders FROM fact_sales"


def order_count(star: Star) -> DataFrame:
    """Distinct order numbers, exact."""
    return star.sales.agg(F.count_distinct("order_number").alias("total_orders"))


ORDER_COUNT_SQL = "SELECT COUNT(DISTINCT order_number) AS total_orders FROM fact_sales"


def buying_customer_count(star: Star) -> DataFrame:
    """Distinct customer keys on order lines, known to the dimension or not."""
    return star.sales.agg(F.count_distinct("customer_key").alias("total_customers"))


BUYING_CUSTOMER_COUNT_SQL = "SELECT COUNT(DISTINCT customer_key) AS total_customers FROM fact_sales"


def fact_measures(star: Star) -> DataFrame:
    """All single measures of the order lines in one row, from one scan."""
    return star.sales.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        int_avg("price").alias("avg_price"),
        F.count("order_number").alias("order_lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("buying_customers"))


def product_count(star: Star) -> DataFrame:
    """Product rows with a name; products sharing a name each count."""
    return star.products.agg(F.count("product_name").alias("total_products"))


PRODUCT_COUNT_SQL = "SELECT COUNT(product_name) AS total_products FROM dim_products"


def customer_count(star: Star) -> DataFrame:
    """Customer rows with a key, repeats included."""
    return star.customers.agg(F.count("customer_key").alias("total_customers"))


CUSTOMER_COUNT_SQL = "SELECT COUNT(customer_key) AS total_customers FROM dim_customers"


def _long_rows(wide: DataFrame, names: dict[str, str]) -> DataFrame:
    """Turn a one-row frame into (measure_name, measure_value) rows."""
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("measure_name"), F.col(col).cast("bigint").alias("measure_value"))
        for label, col in names.items()
    ])))


def kpi_report(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Six headline measures as (measure_name, measure_value) rows.

    The fact is scanned once for its four measures, or they are taken from
    ``fact``, a result of ``fact_measures``.  Total Products counts distinct
    product names, unlike ``product_count``.
    """
    if fact is None:
        fact = fact_measures(star)
    products = star.products.agg(F.count_distinct("product_name").alias("products"))
    customers = star.customers.agg(F.count("customer_key").alias("customers"))
    return (_long_rows(fact, {"Total Sales": "total_sales", "Total Quantity": "total_quantity",
                              "Average Price": "avg_price", "Total Orders": "orders"})
            .unionByName(_long_rows(products, {"Total Products": "products"}))
            .unionByName(_long_rows(customers, {"Total Customers": "customers"})))


KPI_REPORT_SQL = """
SELECT 'Total Sales' AS measure_name, CAST(SUM(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(SUM(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(SUM(price) // NULLIF(COUNT(price), 0) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total Orders', COUNT(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total Products', COUNT(DISTINCT product_name) FROM dim_products
UNION ALL SELECT 'Total Customers', COUNT(customer_key) FROM dim_customers
"""

# ---------------------------------------------------------------------------
# Magnitude: counts and sums by a dimension attribute


def customers_by_country(star: Star) -> DataFrame:
    """Customer rows with a key per country value (text exact, NULL one group)."""
    return (star.customers.groupBy("country")
            .agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.desc("total_customers")))


CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, COUNT(customer_key) AS total_customers FROM dim_customers GROUP BY country
"""


def customers_by_gender(star: Star) -> DataFrame:
    """Customer rows with a key per gender value."""
    return (star.customers.groupBy("gender")
            .agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.desc("total_customers")))


CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, COUNT(customer_key) AS total_customers FROM dim_customers GROUP BY gender
"""


def products_by_category(star: Star) -> DataFrame:
    """Product rows with a key per category value."""
    return (star.products.groupBy("category")
            .agg(F.count("product_key").alias("total_products"))
            .orderBy(F.desc("total_products")))


PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, COUNT(product_key) AS total_products FROM dim_products GROUP BY category
"""


def avg_cost_by_category(star: Star) -> DataFrame:
    """Truncated mean product cost per category, highest first."""
    return (star.products.groupBy("category")
            .agg(int_avg("cost").alias("avg_cost"))
            .orderBy(F.desc("avg_cost")))


AVG_COST_BY_CATEGORY_SQL = """
SELECT category, CAST(SUM(cost) // NULLIF(COUNT(cost), 0) AS BIGINT) AS avg_cost
FROM dim_products GROUP BY category
"""


def _revenue_by(star: Star, dim: str, attributes: list[str], value: str = "sales_amount",
                name: str = "total_revenue") -> DataFrame:
    fact = star.sales
    if dim == "products":
        return aggregate_by_dimension(fact, star.products, "product_key", attributes,
                                      [measure(name, "sum", value)])
    return aggregate_by_dimension(fact, star.customers, "customer_key", attributes,
                                  [measure(name, "sum", value)])


def revenue_by_category(star: Star) -> DataFrame:
    """Revenue per product category; unknown products and categories form the NULL group."""
    return _revenue_by(star, "products", ["category"]).orderBy(F.desc("total_revenue"))


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.category
"""


def revenue_by_customer(star: Star) -> DataFrame:
    """Revenue per known customer (key and name), unknown customers in one all-NULL row."""
    return (_revenue_by(star, "customers", ["customer_key", "first_name", "last_name"])
            .orderBy(F.desc("total_revenue")))


REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(SUM(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
"""


def items_by_country(star: Star) -> DataFrame:
    """Units sold per customer country; unknown customers and countries form the NULL group."""
    return (_revenue_by(star, "customers", ["country"], "quantity", "total_sold_items")
            .orderBy(F.desc("total_sold_items")))


ITEMS_BY_COUNTRY_SQL = """
SELECT c.country, CAST(SUM(f.quantity) AS BIGINT) AS total_sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.country
"""

# ---------------------------------------------------------------------------
# Rankings.  Those that take ``revenue`` rank it instead of summing the lines again.


def product_revenue(star: Star) -> DataFrame:
    """Revenue per product name (keys sharing a name merge; unknown products are NULL)."""
    return _revenue_by(star, "products", ["product_name"])


_PRODUCT_REVENUE_CTE = """
WITH product_revenue AS (
    SELECT p.product_name, CAST(SUM(f.sales_amount) AS BIGINT) AS total_revenue
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY p.product_name
)
"""


def top_products(star: Star, n: int = 5, revenue: DataFrame | None = None) -> DataFrame:
    """The ``n`` product names with the most revenue; ties go to the smaller name."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()]
    return top_n(product_revenue(star) if revenue is None else revenue, order, n)


TOP_PRODUCTS_SQL = _PRODUCT_REVENUE_CTE + """
SELECT product_name, total_revenue FROM product_revenue
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5
"""


def ranked_products(star: Star, n: int = 5, revenue: DataFrame | None = None) -> DataFrame:
    """Product names with revenue rank at most ``n``, every name tied at the cut kept."""
    return rank_at_most(product_revenue(star) if revenue is None else revenue,
                        [F.col("total_revenue").desc_nulls_last()], n, "rank_products")


RANKED_PRODUCTS_SQL = _PRODUCT_REVENUE_CTE + """
SELECT * FROM (
    SELECT product_name, total_revenue,
           CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_products
    FROM product_revenue
) WHERE rank_products <= 5
"""


def bottom_products(star: Star, n: int = 5, revenue: DataFrame | None = None) -> DataFrame:
    """The ``n`` sold product names with the least revenue (a NULL total counts as least)."""
    order = [F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()]
    return top_n(product_revenue(star) if revenue is None else revenue, order, n)


BOTTOM_PRODUCTS_SQL = _PRODUCT_REVENUE_CTE + """
SELECT product_name, total_revenue FROM product_revenue
ORDER BY total_revenue ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
"""



def _customer_order() -> list:
    return [F.col(c).asc_nulls_first() for c in ("customer_key", "first_name", "last_name")]


def top_customers(star: Star, n: int = 10, revenue: DataFrame | None = None) -> DataFrame:
    """The ``n`` customers (key and name) with the most revenue; unknown customers count as one."""
    if revenue is None:
        revenue = _revenue_by(star, "customers", ["customer_key", "first_name", "last_name"])
    return top_n(revenue, [F.col("total_revenue").desc_nulls_last(), *_customer_order()], n)


TOP_CUSTOMERS_SQL = REVENUE_BY_CUSTOMER_SQL + """
ORDER BY total_revenue DESC NULLS LAST, c.customer_key ASC NULLS FIRST,
         c.first_name ASC NULLS FIRST, c.last_name ASC NULLS FIRST
LIMIT 10
"""


def fewest_order_customers(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` buying customers with the fewest distinct orders."""
    orders = aggregate_by_dimension(
        star.sales, star.customers.hint("shuffle_hash"), "customer_key", ["customer_key", "first_name", "last_name"],
        [measure("total_orders", "count_distinct", "order_number")])
    return top_n(orders, [F.col("total_orders").asc(), *_customer_order()], n)


FEWEST_ORDER_CUSTOMERS_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, COUNT(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_orders, c.customer_key ASC NULLS FIRST, c.first_name ASC NULLS FIRST,
         c.last_name ASC NULLS FIRST
LIMIT 3
"""


def product_revenue_ranks(star: Star) -> DataFrame:
    """Every product name ranked by revenue three ways: with gaps, dense, and unique."""
    ranked = global_ranks(product_revenue(star), "total_revenue",
                          tie_break=[F.col("product_name").asc_nulls_first()],
                          names=("revenue_rank", "dense_rank", "row_number"))
    return ranked.select("product_name", "total_revenue", "revenue_rank", "dense_rank", "row_number")


PRODUCT_REVENUE_RANKS_SQL = _PRODUCT_REVENUE_CTE + """
SELECT product_name, total_revenue,
       CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(DENSE_RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS dense_rank,
       CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST)
            AS INTEGER) AS row_number
FROM product_revenue
"""


def top_products_per_category(star: Star, n: int = 3) -> DataFrame:
    """Within each category, the product names ranked ``n`` or better by revenue, ties kept."""
    revenue = _revenue_by(star, "products", ["category", "product_name"])
    return rank_at_most(revenue, [F.col("total_revenue").desc_nulls_last()], n, "rank_in_category",
                        partition_by=["category"])


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT * FROM (
    SELECT category, product_name, total_revenue,
           CAST(RANK() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER)
               AS rank_in_category
    FROM (
        SELECT p.category, p.product_name, CAST(SUM(f.sales_amount) AS BIGINT) AS total_revenue
        FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
        GROUP BY p.category, p.product_name
    )
) WHERE rank_in_category <= 3
"""


# The headline totals kept current by the streaming KPI job.
STREAM_KPI_TOTALS_SQL = """
SELECT COUNT(*) AS total_lines, CAST(SUM(sales_amount) AS BIGINT) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, COUNT(DISTINCT order_number) AS total_orders
FROM fact_sales
"""
