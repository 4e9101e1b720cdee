"""Orders and the product catalogue.

Inputs: ``order_lines`` (large, grows with the data; one product is in about
a tenth of all lines) and ``products`` (the catalogue). An order line matches
a product when the prod_id texts are equal; a null prod_id never matches.

The catalogue is joined as a lookup table: copied to every task when its
row count is within the broadcast bound, otherwise joined by the planner
with adaptive skew handling. Order lines are aggregated per product before
any join where the report allows it, so a hot product collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import enrich
from quarry.session import job_database, shared_path, stage
from quarry.sources.files import from_rows, load_table, read_table

ORDERS = "order_lines"
PRODUCTS = "products"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, ORDERS), load_table(spark, data_dir, PRODUCTS)


def order_product_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its product's name, list price (falling back to
    the order's unit price) and stock."""
    orders, products = _inputs(spark, data_dir)
    joined = enrich(orders, products, "prod_id", fallbacks={"list_price": "unit_price"},
                    renames={"qty": "qty_right"})
    return joined.select("order_id", "prod_id", "unit_price", "qty", "prod_name", "list_price", "qty_right")


ORDER_PRODUCT_ENRICHMENT_SQL = """
SELECT o.order_id, o.prod_id, o.unit_price, o.qty, p.prod_name, coalesce(p.list_price, o.unit_price) AS list_price,
       p.qty AS qty_right
FROM order_lines o LEFT JOIN products p ON o.prod_id = p.prod_id
"""


def orders_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with no matching product, and why."""
    orders, products = _inputs(spark, data_dir)
    unmatched = orders.select("order_id", "prod_id").join(products.select("prod_id"), "prod_id", "left_anti")
    reason = F.when(F.col("prod_id").isNull(), "null_product").otherwise("unknown_product")
    return unmatched.select("order_id", "prod_id", reason.alias("reason"))


ORDERS_UNKNOWN_PRODUCTS_SQL = """
SELECT order_id, prod_id, CASE WHEN prod_id IS NULL THEN 'null_product' ELSE 'unknown_product' END AS reason
FROM order_lines o WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.prod_id = o.prod_id)
"""


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products that no order line names."""
    orders, products = _inputs(spark, data_dir)
    ordered = orders.where(F.col("prod_id").isNotNull()).select("prod_id").distinct()
    return products.join(ordered, "prod_id", "left_anti").select("prod_id", "prod_name")


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT prod_id, prod_name FROM products p WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.prod_id = p.prod_id)
"""


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, units and revenue per ordered product, next to revenue at list price."""
    orders, products = _inputs(spark, data_dir)
    per_product = (orders.where(F.col("prod_id").isNotNull()).groupBy("prod_id")
                   .agg(F.count(F.lit(1)).alias("orders"), F.sum("qty").alias("units"),
                        F.sum(F.col("unit_price") * F.col("qty")).alias("revenue")))
    joined = per_product.join(products.select("prod_id", "list_price"), "prod_id")
    return joined.select("prod_id", "orders", "units", "revenue",
                         (F.col("list_price") * F.col("units")).alias("list_revenue"))


PRODUCT_REVENUE_SQL = """
SELECT p.prod_id, count(*) AS orders, CAST(sum(o.qty) AS BIGINT) AS units,
       CAST(sum(o.unit_price * o.qty) AS BIGINT) AS revenue, CAST(sum(p.list_price * o.qty) AS BIGINT) AS list_revenue
FROM order_lines o JOIN products p ON o.prod_id = p.prod_id GROUP BY p.prod_id
"""


def product_stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose positive ordered quantity exceeds the stock on hand."""
    orders, products = _inputs(spark, data_dir)
    ordered = (orders.where(F.col("prod_id").isNotNull() & (F.col("qty") > 0)).groupBy("prod_id")
               .agg(F.sum("qty").alias("ordered")))
    joined = ordered.join(products.select("prod_id", F.col("qty").alias("stock")), "prod_id")
    return (joined.where(F.col("ordered") > F.col("stock"))
            .select("prod_id", "ordered", "stock", (F.col("ordered") - F.col("stock")).alias("shortfall")))


PRODUCT_STOCK_SHORTFALL_SQL = """
WITH o AS (SELECT prod_id, CAST(sum(qty) AS BIGINT) AS ordered FROM order_lines WHERE qty > 0 GROUP BY prod_id)
SELECT o.prod_id, o.ordered, p.qty AS stock, o.ordered - p.qty AS shortfall
FROM o JOIN products p ON o.prod_id = p.prod_id WHERE o.ordered > p.qty
"""


def allot_stock(orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Serve orders in ascending ``order_id`` from the stock on hand, part
    deliveries included. Returns (order lines with what they get, stock left).

    What earlier orders of a product ask for is summed in two steps: over
    ranges of order ids, then within a range. So the orders of one popular
    product spread over as many tasks as there are ranges.
    """
    asked = F.greatest(F.coalesce("qty", F.lit(0)), F.lit(0))
    # The ranges must stay the same for both steps, so they are written.
    ranged = stage(orders.select("order_id", "prod_id", asked.alias("asked")).repartitionByRange("order_id")
                   .withColumn("part", F.spark_partition_id()), "order-ranges")
    totals = ranged.where("prod_id is not null").groupBy("prod_id", "part").agg(F.sum("asked").alias("in_part"))
    parts = Window.partitionBy("prod_id").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stock = products.select("prod_id", F.greatest(F.coalesce("qty", F.lit(0)), F.lit(0)).alias("stock"))
    offsets = (totals.withColumn("before_part", F.sum("in_part").over(parts) - F.col("in_part"))
               .join(stock, "prod_id").select("prod_id", "part", "before_part", "stock"))
    within = (Window.partitionBy("prod_id", "part").orderBy("order_id", "asked")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.col("before_part") + F.col("up_to_here") - F.col("asked")
    allotted = F.greatest(F.least(F.col("asked"), F.col("stock") - before), F.lit(0))
    served = (ranged.withColumn("up_to_here", F.sum("asked").over(within)).join(offsets, ["prod_id", "part"], "left")
              .select("order_id", "prod_id", "asked",
                      F.when(F.col("stock").isNull(), 0).otherwise(allotted).cast("bigint").alias("allotted"))
              .withColumn("backordered", F.col("asked") - F.col("allotted")))
    wanted = totals.groupBy("prod_id").agg(F.sum("in_part").alias("wanted"))
    left = F.greatest(F.col("stock") - F.coalesce("wanted", F.lit(0)), F.lit(0))
    return served, stock.join(wanted, "prod_id", "left").select("prod_id", left.alias("units_left"))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order gets of the stock on hand, first come first served, and
    what stays back-ordered. The stock left per product is written to the
    folder ``stock_left`` of the job's output."""
    served, left = allot_stock(*_inputs(spark, data_dir))
    left.write.mode("overwrite").parquet(shared_path(spark, "order_fulfilment", data_dir) + "/stock_left")
    return served


ORDER_FULFILMENT_SQL = """
WITH o AS (SELECT order_id, o.prod_id, greatest(o.qty, 0) AS asked, greatest(p.qty, 0) AS stock,
    sum(greatest(o.qty, 0)) OVER (PARTITION BY o.prod_id ORDER BY order_id) - greatest(o.qty, 0) AS before
  FROM order_lines o LEFT JOIN products p ON p.prod_id = o.prod_id),
a AS (SELECT order_id, prod_id, asked, CAST(CASE WHEN stock IS NULL THEN 0 ELSE greatest(least(asked, stock - before), 0) END
      AS BIGINT) AS allotted FROM o)
SELECT *, asked - allotted AS backordered FROM a
"""

# Corrections as the catalogue's keepers typed them in.
CATALOGUE_CORRECTIONS = (
    ("000001", "Scroll Mouse", 250, 20),
    ("000002", "Optical Mouse", 350, 20),
    ("000003", "Wireless Mouse", 450, 50),
    ("000004", "Wireless Keyboard", 580, 50),
    ("000005", "Standard Keyboard", 360, 10),
    ("000006", "16 GB Flash Storage", 240, 100),
    ("000007", "32 GB Flash Storage", 320, 50),
    ("000008", "64 GB Flash Storage", 430, 25),
)


def corrected_catalogue(products: DataFrame, corrections: DataFrame) -> DataFrame:
    """The catalogue with each correction in place of the product of the same
    ``prod_id``, or added if there is none."""
    return products.join(corrections, "prod_id", "left_anti").select(*corrections.columns).unionByName(corrections)


def product_catalogue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with the typed-in corrections, published as the table
    ``catalogue.products``."""
    corrections = from_rows(spark, CATALOGUE_CORRECTIONS, "prod_id STRING, prod_name STRING, list_price BIGINT, qty BIGINT")
    table = f"{job_database(spark, 'catalogue')}.products"
    corrected_catalogue(load_table(spark, data_dir, PRODUCTS), corrections).write.mode("overwrite").saveAsTable(table)
    return read_table(spark, table)


PRODUCT_CATALOGUE_CORRECTIONS_SQL = f"""
WITH c(prod_id, prod_name, list_price, qty) AS (VALUES {", ".join(map(str, CATALOGUE_CORRECTIONS))})
SELECT prod_id, prod_name, list_price, qty FROM products WHERE prod_id IS NULL OR prod_id NOT IN (SELECT prod_id FROM c)
UNION ALL SELECT * FROM c
"""
