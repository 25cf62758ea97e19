"""Typed loading of landed records with a quarantine for rejects.

Each loader turns raw records (CSV fields by position, or JSON objects by
name) into typed rows plus a ``reason`` that is null for accepted rows;
``split_rejects`` separates the two so a bad record never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import (
    csv_fields, default_quantity, is_integer_text, is_plain_price,
    parse_event_time, parse_price, truncate_to_int,
)
from cartwheel.operators.selection import where_computed
from cartwheel.sources import landed
from cartwheel.sources.landed import UPLOAD_KEY

WEB_LOG_FIELDS = ("log_id", "timestamp", "customer_id", "product_id", "action", "quantity")
PRODUCT_FIELDS = ("product_id", "product_name", "category", "price")
CUSTOMER_FIELDS = ("customer_id", "first_name", "last_name", "email", "phone")


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _csv_values(fields: tuple[str, ...]) -> tuple[dict[str, Column], Column]:
    arr = F.col("_fields")
    values = {name: F.get(arr, i) for i, name in enumerate(fields)}
    return values, F.size(arr) < len(fields)


def _json_values(fields: tuple[str, ...]) -> tuple[dict[str, Column], Column]:
    values = {name: F.try_variant_get(F.col("element"), f"$.{name}", "string")
              for name in fields}
    return values, F.lit(False)


def _values(records: DataFrame, fields: tuple[str, ...]):
    """``(records, values, too_few)``. CSV lines are split once into a
    ``_fields`` column that every value then reads."""
    if "element" in records.columns:
        return (records, *_json_values(fields))
    return (records.withColumn("_fields", csv_fields(F.col("raw"))), *_csv_values(fields))


def parse_web_log_records(records: DataFrame) -> DataFrame:
    """Web-log records to typed rows with ``reason``.

    log_id and quantity are numbers or numeric text truncated toward zero; an
    empty or null quantity becomes 1; the time must be a valid
    ``yyyy-MM-dd HH:mm:ss`` text; other values are kept as they are.
    """
    records, v, too_few = _values(records, WEB_LOG_FIELDS)
    log_id = truncate_to_int(v["log_id"], "bigint")
    quantity = default_quantity(v["quantity"])
    event_ts = parse_event_time(v["timestamp"])
    reason = _first_reason((too_few, "too_few_fields"), (log_id.isNull(), "bad_id"),
                           (quantity.isNull(), "bad_quantity"), (event_ts.isNull(), "bad_time"))
    return records.select(
        *UPLOAD_KEY, "record_no", "raw_text",
        log_id.alias("log_id"), event_ts.alias("event_ts"),
        v["customer_id"].alias("customer_id"), v["product_id"].alias("product_id"),
        v["action"].alias("action"), quantity.alias("quantity"), reason.alias("reason"))


def parse_product_records(records: DataFrame) -> DataFrame:
    """Product records to typed rows with ``reason``: integer product_id and
    a plain decimal price with at most two decimals."""
    records, v, too_few = _values(records, PRODUCT_FIELDS)
    product_id = F.when(is_integer_text(v["product_id"]),
                        F.trim(v["product_id"]).try_cast("int"))
    price = parse_price(v["price"])
    reason = _first_reason((too_few, "too_few_fields"), (product_id.isNull(), "bad_id"),
                           (~is_plain_price(v["price"]) | price.isNull(), "bad_price"))
    return records.select(
        *UPLOAD_KEY, "record_no", "raw_text", product_id.alias("product_id"),
        v["product_name"].alias("product_name"), v["category"].alias("category"),
        price.alias("price"), reason.alias("reason"))


def parse_customer_records(records: DataFrame) -> DataFrame:
    """Customer records: five text fields kept exactly as unquoted."""
    records, v, too_few = _values(records, CUSTOMER_FIELDS)
    reason = _first_reason((too_few, "too_few_fields"))
    return records.select(*UPLOAD_KEY, "record_no", "raw_text",
                          *[v[name].alias(name) for name in CUSTOMER_FIELDS],
                          reason.alias("reason"))


def split_rejects(parsed: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: accepted rows without bookkeeping columns,
    and rejects as ``(file_key, landed_at, record_no, target, reason, raw)``."""
    accepted = where_computed(parsed, lambda row: row["reason"].isNull()) \
        .drop("reason", "record_no", "raw_text")
    rejected = where_computed(parsed, lambda row: row["reason"].isNotNull()).select(
        *UPLOAD_KEY, "record_no", F.lit(target).alias("target"), "reason",
        F.col("raw_text").alias("raw"))
    return accepted, rejected


PARSERS = {
    "web_logs": parse_web_log_records,
    "product": parse_product_records,
    "customer": parse_customer_records,
}
# Warehouse table loaded by each routing target.
TARGET_TABLES = {"web_logs": "web_logs", "product": "products", "customer": "customers"}


def parse_landed(uploads: DataFrame, target: str) -> DataFrame:
    """Typed rows with ``reason`` for every data record of the uploads routed
    to ``target``: CSV bodies by position after the header, JSON-array bodies
    by name."""
    mine = uploads.where(F.col("target") == target).select(*UPLOAD_KEY, "extension", "body")
    csv = landed.csv_records(mine.where(F.col("extension").endswith("csv")).drop("extension"))
    js = landed.json_records(mine.where(F.col("extension").endswith("json")).drop("extension"))
    parse = PARSERS[target]
    return parse(csv).unionByName(parse(js))
