"""What customers do over time and what they buy together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.conform import conform_logs
from cartwheel.sources.tables import read_table

CUSTOMER_VISITS_SQL = r"""
WITH logs AS (
  SELECT customer_id, action, try_cast(trim(right(product_id, 3)) AS INT) AS product_id,
         try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS event_ts
  FROM web_logs
  WHERE customer_id IS NOT NULL AND regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
begun AS (
  SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) <= INTERVAL 30 MINUTE AS goes_on
  FROM logs WHERE event_ts IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
              OVER (PARTITION BY customer_id ORDER BY event_ts, goes_on NULLS FIRST ROWS UNBOUNDED PRECEDING) AS visit
  FROM begun)
SELECT customer_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*) AS actions,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'add_to_cart') AS carts,
       count(*) FILTER (action = 'purchase') AS purchases, count(DISTINCT product_id) AS products
FROM numbered GROUP BY customer_id, visit"""


def _numbered_visits(rows: DataFrame, keys: list[str], start: str, end: str, gap_minutes: int) -> DataFrame:
    """Number the stretches of rows of each key that start within the gap of the end before them."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    before = F.lag(end).over(order)
    begins = (before.isNull() | (F.timestamp_diff("SECOND", before, F.col(start)) > 60 * gap_minutes)).cast("int")
    return rows.withColumn("_begins", begins).withColumn("visit", F.sum("_begins").over(order)).drop("_begins")


def _busy_customers(logs: DataFrame, busy: int) -> DataFrame:
    """The customers with more than ``busy`` logs, a thousand at most, as a sketch estimates them."""
    top = logs.agg(F.expr("approx_top_k(customer_id, 1000, 10000)").alias("top")).select(F.inline("top"))
    return top.where(F.col("count") > busy).select(F.col("item").alias("customer_id"))


def visits(logs: DataFrame, gap_minutes: int = 30, busy: int = 100_000) -> DataFrame:
    """Group conformed logs into visits: stretches of a customer's actions no more than
    ``gap_minutes`` apart, without regard to midnight.

    The logs of a customer are shuffled once, to one task. Only those of customers with more than
    ``busy`` logs are spread over many tasks: their visits are first found within each hour. What is
    left of them are a few partial visits an hour, which are then joined where one hour's last meets
    the next one's first. Who counts as busy does not change the result."""
    many = F.broadcast(_busy_customers(logs, busy))
    logs = logs.select("customer_id", "event_ts", "action", "product_id")
    timed = "customer_id is not null and event_ts is not null"
    usual = logs.join(many, "customer_id", "left_anti").where(timed)
    hourly = logs.join(many, "customer_id", "left_semi").where(timed).withColumn("hour", F.date_trunc("hour", "event_ts"))

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        def times(action: str):
            return F.count_if(F.col("action") == action)

        return _numbered_visits(rows, [*keys], "event_ts", "event_ts", gap_minutes).groupBy(*keys, "visit").agg(
            F.min("event_ts").alias("visit_start"), F.max("event_ts").alias("visit_end"),
            F.count(F.lit(1)).alias("actions"), times("view").alias("views"), times("add_to_cart").alias("carts"),
            times("purchase").alias("purchases"), F.collect_set("product_id").alias("seen")).drop("visit")

    parts = _numbered_visits(summed(hourly, "customer_id", "hour"), ["customer_id"], "visit_start", "visit_end", gap_minutes)
    joined = parts.groupBy("customer_id", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        *[F.sum(x).alias(x) for x in ("actions", "views", "carts", "purchases")],
        F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen")).drop("visit")
    return summed(usual, "customer_id").unionByName(joined).withColumn(
        "products", F.size("seen").cast("long")).drop("seen")


def customer_visits(spark: SparkSession, warehouse: str) -> DataFrame:
    """All visits of all customers, known or not, to see how long they last and which end in a purchase."""
    return visits(conform_logs(read_table(spark, warehouse, "web_logs")))


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, number AS product_id
  FROM (SELECT customer_id, action, try_cast(trim(right(product_id, 3)) AS INT) AS number FROM web_logs)
  WHERE action = 'purchase' AND customer_id IN (SELECT customer_id FROM customers)
    AND number IN (SELECT product_id FROM products)),
pairs AS (
  SELECT a.product_id, b.product_id AS also_bought, count(*) AS customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, also_bought)::INT AS rank,
       also_bought, customers
FROM pairs QUALIFY rank <= 5"""


def pairs_in_sets(sets: DataFrame) -> DataFrame:
    """(a, b, customers) for the products a < b that share a set, from one array column of
    distinct products. Pairs are counted within batches of sets, so that only their counts
    are shuffled; sets may be as large as the catalog."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = batch.column(0).flatten().to_numpy().astype(np.int64)
            sizes = np.diff(batch.column(0).offsets.to_numpy())
            left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(products)) - 1  # members after each one
            at, keys, counts = np.flatnonzero(left), [], []
            step, waiting = 1, 0
            while len(at):
                keys.append(products[at] << 32 | products[at + step])
                step += 1
                waiting += len(at)
                at = at[left[at] >= step]
                if waiting > 5_000_000 or not len(at):
                    found, n = np.unique(np.concatenate(keys), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array((found >> 32).astype(np.int32)), pa.array(
                        (found & 0xFFFFFFFF).astype(np.int32)), pa.array(n)], names=["a", "b", "customers"])
                    keys, waiting = [], 0

    return (sets.mapInArrow(count, "a int, b int, customers long")
            .groupBy("a", "b").agg(F.sum("customers").alias("customers")))


def also_bought(bought: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most customers bought too, of equal ones the smaller ids first.

    ``bought`` has ``customer_id, product_id`` for each purchase; repeats don't matter."""
    sets = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    pairs = pairs_in_sets(sets.where(F.size("products") > 1).select("products"))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("also_bought")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("also_bought")))).alias("p"), "customers")
    best = Window.partitionBy("product_id").orderBy(F.desc("customers"), "also_bought")
    return (both.select("p.*", "customers").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", "rank", "also_bought", "customers"))


def also_bought_products(spark: SparkSession, warehouse: str) -> DataFrame:
    """What to show beside each product in a shop, from all purchases of known products by known customers."""
    logs = conform_logs(read_table(spark, warehouse, "web_logs")).where("action = 'purchase'")
    bought = (logs.select("customer_id", "product_id").distinct()
              .join(read_table(spark, warehouse, "products"), "product_id", "left_semi")
              .join(read_table(spark, warehouse, "customers"), "customer_id", "left_semi"))
    return also_bought(bought)
