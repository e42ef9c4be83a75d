"""What is behind the sales: margins per product, causes of yearly change, unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.lookup import aggregate_by_dimension, measure
from starlens.operators.trends import dated
from starlens.sources import Star


def product_margin(star: Star) -> DataFrame:
    """Sales, cost, gross profit and margin per product, by the unit cost that the dimension holds.

    A line has a cost if its amount, its quantity and the unit cost are known;
    the others are counted.  Lines are summed per product key first, as the cost
    is the same for all of them.
    """
    priced = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    keys = star.sales.groupBy("product_key").agg(
        F.sum("sales_amount").alias("sales"), F.sum(F.when(priced, F.col("sales_amount"))).alias("priced_sales"),
        F.sum(F.when(priced, F.col("quantity"))).alias("units"), F.count_if(priced).alias("priced"),
        F.count(F.lit(1)).alias("lines"))
    names = ["category", "subcategory", "product_name"]
    dims = star.products.select(F.col("product_key").alias("__dim_key"), *names, "cost")
    joined = keys.join(dims, keys["product_key"] == dims["__dim_key"], "left")
    costed = F.col("cost").isNotNull() & (F.col("priced") > 0)
    out = joined.groupBy(*names).agg(
        F.sum("sales").alias("total_sales"), F.sum(F.when(costed, F.col("priced_sales"))).alias("costed_sales"),
        F.sum(F.when(costed, F.col("cost") * F.col("units"))).alias("total_cost"),
        F.sum(F.col("lines") - F.when(costed, F.col("priced")).otherwise(0)).alias("uncosted_lines"))
    profit = F.col("costed_sales") - F.col("total_cost")
    return out.select(*names, "total_sales", "costed_sales", "total_cost", profit.alias("gross_profit"), "uncosted_lines",
                      F.when(F.col("costed_sales") != 0, profit / F.col("costed_sales") * 100).alias("margin_pct"))


PRODUCT_MARGIN_SQL = """
SELECT category, subcategory, product_name, CAST(SUM(sales_amount) AS BIGINT) AS total_sales,
       CAST(SUM(sales_amount) FILTER (WHERE costed) AS BIGINT) AS costed_sales,
       CAST(SUM(CAST(cost AS BIGINT) * quantity) FILTER (WHERE costed) AS BIGINT) AS total_cost,
       costed_sales - total_cost AS gross_profit, COUNT(*) FILTER (WHERE NOT costed) AS uncosted_lines,
       CAST(gross_profit AS DOUBLE) / NULLIF(costed_sales, 0) * 100 AS margin_pct
FROM (SELECT *, sales_amount IS NOT NULL AND quantity IS NOT NULL AND cost IS NOT NULL AS costed
      FROM fact_sales LEFT JOIN dim_products USING (product_key))
GROUP BY category, subcategory, product_name
"""


_SUMS = "struct<s: bigint, q: bigint>"


def sales_change_drivers(star: Star) -> DataFrame:
    """Each category's change in yearly sales, split into new and dropped products, units sold and price.

    A product sold in both years changes sales by its units at last year's mean
    price (volume) and by the rest (price).  The parts add up to the change.
    """
    products = aggregate_by_dimension(dated(star.sales), star.products, "product_key", ["category", "product_name"],
                                      [measure("s", "sum", "sales_amount"), measure("q", "sum", "quantity")],
                                      fact_groups={"sold_in": F.year("order_date")})
    values = F.struct(F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("q", F.lit(0)).alias("q"))
    # A year's sales are compared with those before and those after.
    sides = products.select("category", "product_name", F.inline(F.array(
        F.struct(F.col("sold_in").alias("order_year"), values.alias("now"), F.lit(None).cast(_SUMS).alias("past")),
        F.struct((F.col("sold_in") + 1).alias("order_year"), F.lit(None).cast(_SUMS).alias("now"),
                 values.alias("past")))))
    pairs = sides.groupBy("order_year", "category", "product_name").agg(F.max("now").alias("now"), F.max("past").alias("past"))
    s1, q1, s0, q0 = F.col("now.s"), F.col("now.q"), F.col("past.s"), F.col("past.q")
    both = F.col("now").isNotNull() & F.col("past").isNotNull()
    volume = F.when(q0 == 0, (s1 - s0).cast("double")).otherwise((q1 - q0) * s0 / q0)
    price = F.when(q0 == 0, F.lit(0.0)).otherwise(s1 - q1 * s0 / q0)

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).alias(name)

    rows = pairs.groupBy("order_year", "category").agg(
        total(s0, "py_sales"), total(s1, "current_sales"), total(F.when(F.col("past").isNull(), s1), "new_products"),
        total(F.when(F.col("now").isNull(), -s0), "dropped_products"), total(F.when(both, volume), "volume_effect"),
        total(F.when(both, price), "price_effect"))
    years = products.select("sold_in").distinct()
    years = years.join(years.select((F.col("sold_in") + 1).alias("sold_in")), "sold_in")    # both years have sales
    return rows.join(years, rows["order_year"] == years["sold_in"], "left_semi")


SALES_CHANGE_DRIVERS_SQL = """
WITH products AS (SELECT YEAR(order_date) AS y, category, product_name, COALESCE(SUM(sales_amount), 0)::BIGINT AS s,
                         COALESCE(SUM(quantity), 0)::BIGINT AS q
                  FROM fact_sales LEFT JOIN dim_products USING (product_key) WHERE order_date IS NOT NULL GROUP BY ALL),
pairs AS (SELECT COALESCE(n.y, p.y + 1) AS y, COALESCE(n.category, p.category) AS category, n.s AS s1, n.q AS q1,
                 p.s AS s0, p.q AS q0
          FROM products n FULL JOIN products p ON n.y = p.y + 1 AND n.category IS NOT DISTINCT FROM p.category
               AND n.product_name IS NOT DISTINCT FROM p.product_name)
SELECT CAST(y AS INTEGER) AS order_year, category, COALESCE(SUM(s0), 0)::BIGINT AS py_sales,
       COALESCE(SUM(s1), 0)::BIGINT AS current_sales,
       COALESCE(SUM(s1) FILTER (WHERE s0 IS NULL), 0)::BIGINT AS new_products,
       COALESCE(-SUM(s0) FILTER (WHERE s1 IS NULL), 0)::BIGINT AS dropped_products,
       COALESCE(SUM(CASE WHEN q0 = 0 THEN s1 - s0 ELSE (q1 - q0) * s0::DOUBLE / q0 END)
                FILTER (WHERE s0 IS NOT NULL AND s1 IS NOT NULL), 0) AS volume_effect,
       COALESCE(SUM(CASE WHEN q0 = 0 THEN 0 ELSE s1 - q1 * s0::DOUBLE / q0 END)
                FILTER (WHERE s0 IS NOT NULL AND s1 IS NOT NULL), 0) AS price_effect
FROM pairs WHERE y IN (SELECT y FROM products) AND y - 1 IN (SELECT y FROM products) GROUP BY y, category
"""


def sales_anomalies(star: Star, days: int = 28, spreads: int = 5) -> DataFrame:
    """Days on which a category sold nothing, or far more or less than in the ``days`` days before.

    Far means more than ``spreads`` median deviations from the median.  Sales are
    summed per day first, so a category's window holds days, not lines.
    """
    daily = aggregate_by_dimension(dated(star.sales), star.products, "product_key", ["category"],
                                   [measure("day_sales", "sum", "sales_amount")], fact_groups=["order_date"])
    last = daily.agg(F.max("order_date")).scalar()
    calendar = daily.groupBy("category").agg(F.min("order_date").alias("first")).select(
        "category", F.explode(F.sequence("first", last)).alias("order_date"), F.lit(False).alias("sold"))
    filled = (daily.withColumn("sold", F.lit(True)).unionByName(calendar, allowMissingColumns=True)
              .groupBy("category", "order_date").agg(F.coalesce(F.sum("day_sales"), F.lit(0)).alias("day_sales"),
                                                     F.max("sold").alias("sold")))
    before = Window.partitionBy("category").orderBy("order_date").rowsBetween(-days, -1)

    def median(values: Column) -> Column:
        ordered = F.sort_array(values)
        return (F.get(ordered, (days - 1) // 2) + F.get(ordered, days // 2)) / 2.0

    judged = filled.withColumn("recent", F.collect_list("day_sales").over(before)).where(F.size("recent") == days)
    # As a generator's output the median is computed once, not for every day that is compared with it.
    judged = judged.select("*", F.explode(F.array(median(F.col("recent")))).alias("usual_sales"))
    judged = judged.withColumn("spread", median(F.transform("recent", lambda s: F.abs(s - F.col("usual_sales")))))
    far = F.when(F.col("spread") > 0, spreads * F.col("spread"))
    anomaly = (F.when(~F.col("sold") & (F.col("usual_sales") > 0), "No Sales")
               .when(F.col("day_sales") > F.col("usual_sales") + far, "High")
               .when(F.col("day_sales") < F.col("usual_sales") - far, "Low"))
    return (judged.withColumn("anomaly", anomaly).where("anomaly is not null")
            .select("order_date", "category", "day_sales", "usual_sales", "spread", "anomaly"))


SALES_ANOMALIES_SQL = """
WITH daily AS (SELECT order_date, category, COALESCE(SUM(sales_amount), 0)::BIGINT AS day_sales
               FROM fact_sales LEFT JOIN dim_products USING (product_key) WHERE order_date IS NOT NULL GROUP BY ALL),
days AS (SELECT category, UNNEST(generate_series(MIN(order_date), (SELECT MAX(order_date) FROM daily), INTERVAL 1 DAY))::DATE
                AS order_date FROM daily GROUP BY category),
filled AS (SELECT d.*, COALESCE(day_sales, 0) AS day_sales, s.order_date IS NOT NULL AS sold
           FROM days d LEFT JOIN daily s ON s.order_date = d.order_date AND s.category IS NOT DISTINCT FROM d.category),
recent AS (SELECT *, LIST(day_sales) OVER w AS recent, MEDIAN(day_sales) OVER w AS usual_sales FROM filled
           WINDOW w AS (PARTITION BY category ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
judged AS (SELECT *, list_median(list_transform(recent, lambda x: ABS(x - usual_sales))) AS spread FROM recent WHERE len(recent) = 28)
SELECT order_date, category, day_sales, usual_sales, spread,
       CASE WHEN NOT sold AND usual_sales > 0 THEN 'No Sales'
            WHEN spread > 0 AND day_sales > usual_sales + 5 * spread THEN 'High'
            WHEN spread > 0 AND day_sales < usual_sales - 5 * spread THEN 'Low' END AS anomaly
FROM judged WHERE anomaly IS NOT NULL
"""
