"""The activity table, aggregated before the customer join.

Catalyst never moves an aggregate below a join. The customer file grows with the
data, and joining every log row to it means shuffling the whole log table on
customer_id, with a hot customer's rows all landing in one partition. Reports need
only additive measures, so the logs are first joined to the catalog, which Spark
broadcasts while it is small, then aggregated per customer and report key, and only
those rows are shuffled to meet the customer file. A hot customer shrinks to one row
per key before the shuffle.

A customer id loaded twice still doubles its rows: the join repeats each
aggregated row once per customer row, and every measure is a sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.schemas import MONEY

CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "email", "phone")


def preaggregated_activity(logs: DataFrame, products: DataFrame, customers: DataFrame,
                           dims: Sequence[str]) -> DataFrame:
    """Weighted activity rows: ``customer_id``, ``dims`` and the measures
    ``_n`` (activity rows), ``_qty`` (sum of quantity), ``_amount`` (sum of
    quantity x price), ``_first`` and ``_last`` (event time range).

    ``dims`` may name log columns (``action``, ``product_id``), catalog
    columns (``category``, ``product_name``, ``price``), customer columns,
    ``event_date`` and ``event_hour`` (the date and hour of the event time).
    """
    customer_dims = [d for d in dims if d in CUSTOMER_ATTRIBUTES]
    row_dims = [d for d in dims if d not in CUSTOMER_ATTRIBUTES and d != "customer_id"]
    if "event_date" in row_dims:
        logs = logs.withColumn("event_date", F.to_date("event_ts"))
    if "event_hour" in row_dims:
        logs = logs.withColumn("event_hour", F.hour("event_ts"))
    priced = logs.join(products, "product_id")
    partial = priced.groupBy("customer_id", *row_dims).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").alias("_qty"),
        F.sum((F.col("quantity") * F.col("price")).cast(MONEY)).alias("_amount"),
        F.min("event_ts").alias("_first"),
        F.max("event_ts").alias("_last"),
    )
    return partial.join(customers.select("customer_id", *customer_dims), "customer_id")
