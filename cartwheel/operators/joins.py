"""The star join of logs with the product catalog and the customer file.

The joins carry no hints: Spark broadcasts a dimension whose size in bytes is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles a larger one, where adaptive
execution splits the partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.schemas import ACTIVITY_COLUMNS, MONEY

def join_products(logs: DataFrame, products: DataFrame) -> DataFrame:
    """Every conformed log with each catalog row of its product number.

    Null and unknown product numbers drop out; a product id loaded twice
    yields two rows. Columns: the six log columns, then product_name,
    category and price.
    """
    joined = logs.join(products, "product_id")
    return joined.select("log_id", "event_ts", "customer_id", "product_id",
                         "action", "quantity", "product_name", "category", "price")


def purchase_details(logs: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases with their product details, ordered by product name.

    ``log_id`` and ``event_ts`` break ties so that a hot product name still
    spreads over several range partitions of the sort.
    """
    rows = join_products(purchases_only(logs), products)
    return rows.orderBy("product_name", "log_id", "event_ts")


def purchases_only(df: DataFrame) -> DataFrame:
    """Rows whose action is exactly ``purchase``; cart rows are not revenue."""
    return df.where(F.col("action") == "purchase")


def views_only(df: DataFrame) -> DataFrame:
    """Rows whose action is exactly ``view``."""
    return df.where(F.col("action") == "view")


def line_sales(logs: DataFrame, products: DataFrame) -> DataFrame:
    """One ``(sales, product_id, product_name)`` row per purchase line, priced
    from the catalog before any customer join: sales = price x quantity."""
    p = products.select("product_id", "product_name", "price")
    rows = purchases_only(logs).select("product_id", "quantity").join(p, "product_id")
    return rows.select((F.col("price") * F.col("quantity")).cast(MONEY).alias("sales"),
                       "product_id", "product_name")


def denormalize(logs: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The activity table: each log with its product and customer rows.

    Inner joins on the integer product number and on the exact customer code;
    repeated dimension keys multiply rows. Thirteen columns in activity order,
    one ``product_id``. The fact table stays on the streamed side of both
    joins.
    """
    joined = logs.join(products, "product_id").join(customers, "customer_id")
    return joined.select(*ACTIVITY_COLUMNS)


def product_sales_by_number(logs: DataFrame, products: DataFrame) -> DataFrame:
    """``(product_id, product_sales)``: per product number, the sum of price x
    quantity over purchases joined to the catalog only."""
    return (line_sales(logs, products)
            .groupBy("product_id")
            .agg(F.sum("sales").cast(MONEY).alias("product_sales")))


def activity_with_product_sales(activity: DataFrame, product_sales: DataFrame) -> DataFrame:
    """Each activity row, of any action, with the total sales of its product.

    The weighted reports pair every activity row with every sale of its
    product and then sum; summing first and joining one row per product gives
    the same totals without materializing the pairs.
    """
    return (activity.join(product_sales, "product_id")
            .select("log_id", "customer_id", "first_name", "last_name",
                    "product_id", "category", "action", "product_sales"))
