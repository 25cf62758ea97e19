"""Data-quality checks on the loaded tables: repeated keys, unmatched join
keys and how raw product codes convert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import product_code, product_number


def _distinct_rows(df: DataFrame):
    # A struct of all columns is never null, and grouping compares its null
    # fields as equal, so this counts distinct rows with nulls counting alike.
    return F.count_distinct(F.struct(*df.columns))


def shared_log_ids(web_logs: DataFrame) -> DataFrame:
    """``(log_id, n_rows, n_distinct)`` for log ids on more than one row.
    ``n_distinct`` above 1 means different events share the id."""
    return (web_logs.groupBy("log_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), _distinct_rows(web_logs).alias("n_distinct"))
            .where(F.col("n_rows") > 1))


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """``(table_name, key, n_rows, n_variants)`` for keys on more than one row."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"), _distinct_rows(df).alias("n_variants"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("key"), "n_rows", "n_variants"))


def repeated_dimension_keys(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Product and customer keys loaded more than once."""
    return repeated_keys(products, "product_id", "products").unionByName(
        repeated_keys(customers, "customer_id", "customers"))


def unmatched_log_keys(logs: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``(product_matched, customer_matched, n_logs, n_purchases)``.

    Logs are first counted per (customer, product number), so a hot customer
    shrinks to one row per product before the join to the customer keys.
    Joining against distinct keys flags a match without multiplying rows.
    """
    per_key = (logs.groupBy("customer_id", "product_id")
               .agg(F.count(F.lit(1)).alias("n_logs"),
                    F.count_if(F.col("action") == "purchase").alias("n_purchases")))
    product_keys = products.select("product_id").distinct().withColumn("p_hit", F.lit(True))
    customer_keys = customers.select("customer_id").distinct().withColumn("c_hit", F.lit(True))
    flagged = (per_key.join(product_keys, "product_id", "left")
               .join(customer_keys, "customer_id", "left"))
    return (flagged.groupBy(F.coalesce("p_hit", F.lit(False)).alias("product_matched"),
                            F.coalesce("c_hit", F.lit(False)).alias("customer_matched"))
            .agg(F.sum("n_logs").alias("n_logs"), F.sum("n_purchases").alias("n_purchases")))


def product_code_values(web_logs: DataFrame) -> DataFrame:
    """How each distinct raw product code converts: default product number,
    all-trailing-digits number and canonical code."""
    codes = web_logs.groupBy(F.col("product_id").alias("product_code")) \
        .agg(F.count(F.lit(1)).alias("n"))
    number = product_number("product_code")
    return codes.select(
        "product_code", "n",
        number.alias("product_number"),
        product_number("product_code", None).alias("product_number_wide"),
        product_code(number).alias("canonical_code"))
