"""Bring the warehouse up to date from everything that landed, and report on it."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.csvtext import csv_fields
from cartwheel.operators import conform, joins, loading, reports
from cartwheel.operators.components import smallest_members
from cartwheel.plans import activity_reports as activity
from cartwheel.plans import landing, queue_jobs
from cartwheel.schemas import CUSTOMERS, MONEY, PRODUCTS
from cartwheel.session import job_dir
from cartwheel.sinks.files import csv_line_of_array
from cartwheel.sinks.named_files import write_named_files
from cartwheel.sources import landed
from cartwheel.sources.parquet_uploads import parquet_upload_rows
from cartwheel.sources.tables import read_table, table_path


def load_parquet_files(spark: SparkSession, warehouse: str, out: str, into: str | None = None) -> DataFrame:
    """Convert landed Parquet files to CSV and load their records by position.

    Under ``out``: ``csv`` (``<file_key>/<stem>.csv`` with a header for each
    upload), the loaded rows in ``web_logs``, ``product`` and ``customer``, rejected
    records in ``quarantine`` and the keys of unreadable files in ``unreadable``.
    Loaded rows are also appended to the tables of the warehouse ``into``, if given.
    Returns every record with the reason for its rejection, if any."""
    ups = landed.with_route(read_table(spark, warehouse, "landed_parquet_files").dropDuplicates(["file_key"]))
    ups = ups.where(F.col("target").isin(*loading.PARSERS))
    parquet_upload_rows(ups).write.parquet(f"{out}/rows")
    names = ups.select("file_key", "landed_at", "stem", "target")
    rows = spark.read.parquet(f"{out}/rows").join(names, "file_key")
    rows.where("record_no is null").select("file_key", "landed_at").write.parquet(f"{out}/unreadable")
    rows = rows.where("record_no is not null").withColumn("raw", csv_line_of_array(F.col("fields")))
    write_named_files(rows.withColumn("name", F.concat("file_key", F.lit("/"), "stem", F.lit(".csv"))),
                      f"{out}/csv", "name", "record_no", "raw")
    records = None
    for target, parse in loading.PARSERS.items():
        mine = rows.where((F.col("target") == target) & (F.col("record_no") > 0))
        parsed = parse(mine.select(*landed.UPLOAD_KEY, "record_no", "raw", F.col("raw").alias("raw_text")))
        accepted, rejected = loading.split_rejects(parsed, target)
        accepted.write.parquet(f"{out}/{target}")
        if into:
            landing.append_to_table(spark.read.parquet(f"{out}/{target}"), into, loading.TARGET_TABLES[target])
        rejected.write.mode("append").parquet(f"{out}/quarantine")
        part = parsed.select(*landed.UPLOAD_KEY, "record_no", F.lit(target).alias("target"),
                             csv_fields(F.col("raw_text")).alias("fields"), "reason")
        records = part if records is None else records.unionByName(part)
    return records


def load_parquet_uploads(spark: SparkSession, warehouse: str, into: str | None = None) -> DataFrame:
    """Every record of the landed Parquet files, loaded or rejected."""
    return load_parquet_files(spark, warehouse, job_dir(spark, "parquet_uploads"), into)


def _loaded_parquet(spark: SparkSession, warehouse: str, loaded: str | None, target: str) -> DataFrame:
    if loaded is None:
        loaded = job_dir(spark, "parquet_uploads")
        load_parquet_files(spark, warehouse, loaded)
    return spark.read.parquet(f"{loaded}/{target}")


def _listed_products(spark: SparkSession, warehouse: str, loaded: str | None) -> DataFrame:
    """Every catalog row, without a date, and every landed product record with its ``landed_at``."""
    columns = [*PRODUCTS.names, "landed_at"]
    return (read_table(spark, warehouse, "products").withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
            .unionByName(landing.load_product_files(spark, warehouse).select(columns))
            .unionByName(_loaded_parquet(spark, warehouse, loaded, "product").select(columns)))


def _newest_products(listed: DataFrame) -> DataFrame:
    newest = listed.groupBy("product_id").agg(F.max(F.struct("landed_at", "price", "product_name", "category")).alias("r"))
    return newest.select("product_id", "r.product_name", "r.category", "r.price", F.col("r.landed_at").alias("listed_at"))


def refresh_product_catalog(spark: SparkSession, warehouse: str, loaded: str | None = None) -> DataFrame:
    """One current row per product: the newest landed record, else the catalog's
    own. Of equally new ones the highest price wins, then the greatest texts.
    ``loaded`` names a folder that ``load_parquet_files`` has filled."""
    catalog = _newest_products(_listed_products(spark, warehouse, loaded))
    path = job_dir(spark, "catalog") + "/products"
    catalog.write.parquet(path)
    return spark.read.schema(catalog.schema).parquet(path)


def sales_at_listed_price(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Each product's sales at the prices listed when they were made, beside those at today's price,
    so that later price changes don't alter past revenue.

    Writes ``out/price_history``: each product's prices with the time from which they hold (null:
    from the start). Products without a purchase or without any listing are left out."""
    out = out or job_dir(spark, "listed_prices")
    listed = _listed_products(spark, warehouse, None)
    listed.groupBy("product_id", F.col("landed_at").alias("valid_from")).agg(F.max("price").alias("price")) \
        .write.parquet(f"{out}/price_history")
    history = spark.read.parquet(f"{out}/price_history")
    purchases = (joins.purchases_only(activity.conform_web_logs(spark, warehouse))
                 .where("product_id is not null and event_ts is not null")
                 .groupBy("product_id", "event_ts").agg(F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units")))
    valued = reports.sum_at_price_of_the_time(purchases, history)
    return valued.join(_newest_products(listed).select("product_id", F.col("price").alias("current")), "product_id").select(
        "product_id", "purchases", "units", "sales",
        (F.col("units").cast("decimal(20,0)") * F.col("current")).cast(MONEY).alias("sales_at_current_price"))


def _customer_sources(spark: SparkSession, warehouse: str, loaded: str | None) -> DataFrame:
    """Every record of a customer as ``r``, with the rank of its source and its date."""
    def ranked(df: DataFrame, rank: int) -> DataFrame:
        at = F.col("landed_at") if "landed_at" in df.columns else F.lit(None).cast("timestamp_ntz")
        return df.select("customer_id", F.struct(F.lit(rank).alias("rank"), at.alias("at"), *CUSTOMERS.names[1:]).alias("r"))

    return (ranked(landing.load_customer_files(spark, warehouse), 2)
            .unionByName(ranked(_loaded_parquet(spark, warehouse, loaded, "customer"), 2))
            .unionByName(ranked(read_table(spark, warehouse, "customers"), 1))
            .unionByName(ranked(conform.conform_customers(read_table(spark, warehouse, "customer_registry")), 0)))


def merge_customer_sources(spark: SparkSession, warehouse: str, loaded: str | None = None) -> DataFrame:
    """One row per customer: the newest landed record, else the customer table's,
    else the registry's; of equal ones, that with the greatest texts."""
    found = _customer_sources(spark, warehouse, loaded)
    source = F.when(F.col("r.rank") == 2, "landed").when(F.col("r.rank") == 1, "customers").otherwise("registry")
    merged = found.groupBy("customer_id").agg(F.max("r").alias("r")).select(
        "customer_id", *[f"r.{x}" for x in CUSTOMERS.names[1:]], source.alias("source"))
    path = job_dir(spark, "merged_customers") + "/customers"
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def linked_accounts(spark: SparkSession, warehouse: str) -> DataFrame:
    """``(customer_id, group_id, accounts)``: customer accounts that share an email address or phone
    number, directly or through others, so that a person with several accounts can count as one.

    Emails compare without surrounding spaces and case, phones by their last ten digits."""
    sources = _customer_sources(spark, warehouse, None)
    email = F.translate(F.trim("r.email"), ascii_uppercase, ascii_lowercase)
    phone = F.right(F.regexp_replace("r.phone", "[^0-9]", ""), F.lit(10))
    contacts = sources.select("customer_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), email.alias("value")),
        F.struct(F.lit("phone").alias("kind"), phone.alias("value")))).alias("contact")).where("contact.value <> ''").distinct()
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"))
    groups = smallest_members(contacts.join(first, "contact").select(F.col("customer_id").alias("a"), "b"))
    members = (sources.select("customer_id").distinct().join(groups.withColumnRenamed("a", "customer_id"), "customer_id", "left")
               .select("customer_id", F.coalesce("b", "customer_id").alias("group_id")))
    return members.join(members.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts")), "group_id").select(
        "customer_id", "group_id", "accounts")


def load_everything(spark: SparkSession, warehouse: str, out: str) -> None:
    """Write a warehouse to ``out`` that holds the tables of ``warehouse`` and all
    that landed in files or came through the queue."""
    loaded = f"{out}/parquet_uploads"
    load_parquet_files(spark, warehouse, loaded)
    refresh_product_catalog(spark, warehouse, loaded).select(PRODUCTS.names).write.parquet(table_path(out, "products"))
    merge_customer_sources(spark, warehouse, loaded).select(CUSTOMERS.names).write.parquet(table_path(out, "customers"))
    read_table(spark, warehouse, "web_logs").write.parquet(table_path(out, "web_logs"))
    for rows in (landing.load_web_log_files(spark, warehouse), spark.read.parquet(f"{loaded}/web_logs"),
                 queue_jobs.load_queue_to_web_logs(spark, warehouse)):
        landing.append_to_table(rows, out, "web_logs")


def _activity_for_reports(spark: SparkSession, warehouse: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Activity rows for each customer and action, and purchases for each product and category.

    Both are stored under ``out``, so that reports on them don't read and join the logs again."""
    by_customer = activity.activity_for(spark, warehouse, ["action"]).select("customer_id", "action", "_n", "_amount")
    purchases = joins.purchases_only(activity.activity_for(spark, warehouse, ["action", "product_id", "category"]))
    by_product = purchases.groupBy("action", "product_id", "category").agg(
        F.sum("_n").alias("_n"), F.sum("_amount").cast(MONEY).alias("_amount"))
    stored = []
    for name, rows in (("by_customer", by_customer), ("by_product", by_product)):
        rows.write.parquet(f"{out}/{name}")
        stored.append(spark.read.schema(rows.schema).parquet(f"{out}/{name}"))
    return stored[0], stored[1]


def landed_activity_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """The activity reports over the warehouse and all that landed, as one frame
    ``(report, item, value)``."""
    out = job_dir(spark, "warehouse")
    load_everything(spark, warehouse, out)
    by_customer, by_product = _activity_for_reports(spark, out, f"{out}/activity")
    found = None
    for report, rows, item, value in [
            (activity.action_counts, by_customer, "action", "n"),
            (activity.unique_customers, by_customer, None, "unique_customers"),
            (activity.revenue_by_category, by_product, "category", "total_sale_by_category"),
            (activity.total_sales, by_customer, None, "total_sales"),
            (activity.revenue_by_product, by_product, "product_id", "total_sale"),
            (activity.spend_by_customer, by_customer, "customer_id", "total_purchase")]:
        part = report(spark, out, rows).select(
            F.lit(report.__name__).alias("report"),
            (F.col(item) if item else F.lit(None)).cast("string").alias("item"), F.col(value).cast(MONEY).alias("value"))
        found = part if found is None else found.unionByName(part)
    return found
