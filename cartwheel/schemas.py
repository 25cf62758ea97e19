"""Declared schemas for every table the jobs read or write.

Sources are read with these schemas rather than by inference: inference costs
an extra pass over the data and guesses differently per file.
"""

from pyspark.sql.types import (
    BinaryType, BooleanType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

PRICE = DecimalType(12, 2)
MONEY = DecimalType(38, 2)

# Raw web logs as delivered: every value still text except the ids.
WEB_LOGS = StructType([
    StructField("log_id", LongType()),
    StructField("timestamp", StringType()),
    StructField("customer_id", StringType()),
    StructField("product_id", StringType()),
    StructField("action", StringType()),
    StructField("quantity", IntegerType()),
])

# Web logs after conforming: integer product number and parsed event time.
LOGS = StructType([
    StructField("log_id", LongType()),
    StructField("event_ts", TimestampNTZType()),
    StructField("customer_id", StringType()),
    StructField("product_id", IntegerType()),
    StructField("action", StringType()),
    StructField("quantity", IntegerType()),
])

PRODUCTS = StructType([
    StructField("product_id", IntegerType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("price", PRICE),
])

CUSTOMERS = StructType([
    StructField("customer_id", StringType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("email", StringType()),
    StructField("phone", StringType()),
])

CUSTOMER_REGISTRY = StructType([
    StructField("id", LongType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("email", StringType()),
    StructField("phone", StringType()),
])

QUEUE_MESSAGES = StructType([
    StructField("message_id", StringType()),
    StructField("enqueued_at", TimestampNTZType()),
    StructField("body", StringType()),
])

LANDED_FILES = StructType([
    StructField("file_key", StringType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("size_bytes", LongType()),
    StructField("body", StringType()),
])

LANDED_PARQUET_FILES = StructType([
    StructField("file_key", StringType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("size_bytes", LongType()),
    StructField("content", BinaryType()),
])

# The denormalized activity table, in its column order.
ACTIVITY = StructType(LOGS.fields + PRODUCTS.fields[1:] + CUSTOMERS.fields[1:])
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY.fields]
LOG_COLUMNS = [f.name for f in LOGS.fields]

# Two-column rows appended to a database table.
ID_NAME = StructType([
    StructField("id", IntegerType()),
    StructField("name", StringType()),
])

TABLE_SCHEMAS = {
    "web_logs": WEB_LOGS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "customer_registry": CUSTOMER_REGISTRY,
    "queue_messages": QUEUE_MESSAGES,
    "landed_files": LANDED_FILES,
    "landed_parquet_files": LANDED_PARQUET_FILES,
}

__all__ = [
    "ACTIVITY", "ACTIVITY_COLUMNS", "BooleanType", "CUSTOMERS",
    "CUSTOMER_REGISTRY", "ID_NAME", "LANDED_FILES",
    "LANDED_PARQUET_FILES", "LOGS", "LOG_COLUMNS",
    "MONEY", "PRICE", "PRODUCTS", "QUEUE_MESSAGES", "TABLE_SCHEMAS", "WEB_LOGS",
]
