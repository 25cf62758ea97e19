"""Conform raw inputs to the model's keys and types."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import customer_code, parse_event_time, product_number
from cartwheel.schemas import CUSTOMERS, LOG_COLUMNS, WEB_LOGS

#: The actions that reports know.
ACTIONS = ("view", "add_to_cart", "purchase")


def conform_logs(web_logs: DataFrame, width: int | None = 3) -> DataFrame:
    """Raw web logs with the product code replaced by its integer product
    number and the time text parsed into ``event_ts``. Every row is kept;
    values that do not convert become null."""
    return web_logs.select(
        "log_id",
        parse_event_time("timestamp").alias("event_ts"),
        "customer_id",
        product_number("product_id", width).alias("product_id"),
        "action",
        "quantity",
    )


def web_log_rejects(web_logs: DataFrame) -> DataFrame:
    """Raw web-log rows whose time or product code does not convert, with the
    first failing reason: ``bad_time`` or ``bad_product``."""
    reason = (F.when(parse_event_time("timestamp").isNull(), F.lit("bad_time"))
               .when(product_number("product_id").isNull(), F.lit("bad_product")))
    cols = [f.name for f in WEB_LOGS.fields]
    return web_logs.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())


def repaired_logs(web_logs: DataFrame) -> DataFrame:
    """Every raw web log as ``raw``, its repaired columns, and the ``reason`` if it is beyond repair.

    Spaces around a value and the case of ids and actions don't matter. A ``T`` may stand between
    date and time, and hyphens in an action for underscores. The product number is made of all
    digits that end the code. Reasons: ``bad_time``, ``no_customer``, ``bad_product``, ``bad_action``.
    """
    def with_case(name: str, source: str, target: str) -> Column:
        return F.translate(F.trim(F.col(f"raw.{name}")), source, target)

    raw = web_logs.select(F.struct(*[f.name for f in WEB_LOGS.fields]).alias("raw"))
    repaired = raw.select(
        "raw", "raw.log_id",
        parse_event_time(F.regexp_replace(F.trim("raw.timestamp"), r"^([0-9-]{10})T", "$1 ")).alias("event_ts"),
        with_case("customer_id", ascii_lowercase, ascii_uppercase).alias("customer_id"),
        product_number("raw.product_id", None).alias("product_id"),
        with_case("action", ascii_uppercase + "-", ascii_lowercase + "_").alias("action"),
        "raw.quantity")
    known = F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False))
    return repaired.withColumn("reason", F.when(F.col("event_ts").isNull(), "bad_time")
                               .when(F.col("customer_id").isNull(), "no_customer")
                               .when(F.col("product_id").isNull(), "bad_product")
                               .when(~known, "bad_action"))


def conform_customers(registry: DataFrame) -> DataFrame:
    """Customer export with numeric ids in the customer file layout:
    ``id`` becomes ``customer_id`` = ``CUST<id>``; other columns pass through."""
    return registry.select(
        customer_code("id").alias("customer_id"),
        *[f.name for f in CUSTOMERS.fields[1:]],
    )


__all__ = ["LOG_COLUMNS", "conform_customers", "conform_logs", "repaired_logs", "web_log_rejects"]
