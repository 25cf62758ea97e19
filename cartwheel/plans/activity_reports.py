"""Activity jobs: build the denormalized activity table from the warehouse
tables and answer the business questions asked of it.

Every job takes ``(spark, warehouse)``, where ``warehouse`` is the folder
holding ``web_logs``, ``products`` and ``customers`` as Parquet, and returns a
DataFrame. Jobs that persist data write under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import conform, joins, quality, ranking, reports
from cartwheel.operators.activity import preaggregated_activity
from cartwheel.schemas import ACTIVITY, ACTIVITY_COLUMNS, LOG_COLUMNS, MONEY
from cartwheel.session import job_dir
from cartwheel.sources.tables import read_table


def read_inputs(spark: SparkSession, warehouse: str, width: int | None = 3):
    """Conformed logs, products and customers, read with declared schemas."""
    logs = conform.conform_logs(read_table(spark, warehouse, "web_logs"), width)
    products = read_table(spark, warehouse, "products")
    customers = read_table(spark, warehouse, "customers")
    return logs, products, customers


def activity_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """The activity table, computed (not stored): logs x products x customers."""
    return joins.denormalize(*read_inputs(spark, warehouse))


def activity_for(spark: SparkSession, warehouse: str, dims: list[str]) -> DataFrame:
    """The activity a report over ``dims`` needs: logs aggregated per customer and
    ``dims`` before they meet the customer file (see ``operators.activity``)."""
    return preaggregated_activity(*read_inputs(spark, warehouse), dims)


# -- the activity table and its row-level views -------------------------------

def conform_web_logs(spark: SparkSession, warehouse: str, width: int | None = 3) -> DataFrame:
    """Every web log with its integer product number and parsed event time."""
    return conform.conform_logs(read_table(spark, warehouse, "web_logs"), width)


def web_log_rejects(spark: SparkSession, warehouse: str, quarantine: str | None = None) -> DataFrame:
    """Web logs whose time or product code does not convert, with the reason,
    written to a quarantine table and returned from it."""
    rejects = conform.web_log_rejects(read_table(spark, warehouse, "web_logs"))
    target = quarantine or job_dir(spark, "web_log_rejects") + "/quarantine"
    rejects.write.mode("append").parquet(target)
    return spark.read.schema(rejects.schema).parquet(target)


def clean_web_logs(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Web logs with misspelt ids, times and actions repaired and exact repeats dropped, so that
    reports count each action once, for the right product and customer.

    Writes the cleaned table to ``out/web_logs`` and returns it from there. Rows beyond repair go
    to ``out/quarantine`` as they were, with the reason."""
    out = out or job_dir(spark, "clean_web_logs")
    logs = conform.repaired_logs(read_table(spark, warehouse, "web_logs"))
    logs.where("reason is not null").select("raw.*", "reason").write.parquet(f"{out}/quarantine")
    cleaned = logs.where("reason is null").select(*LOG_COLUMNS).distinct()
    cleaned.write.parquet(f"{out}/web_logs")
    return spark.read.schema(cleaned.schema).parquet(f"{out}/web_logs")


def build_activity_table(spark: SparkSession, warehouse: str, target: str | None = None,
                         partition_by_date: bool = False) -> DataFrame:
    """Write the activity table as Parquet and return it read back.

    With ``partition_by_date`` the files are laid out by event date, so
    date filters prune whole folders.
    """
    activity = activity_table(spark, warehouse)
    target = target or job_dir(spark, "activity") + "/activity"
    writer = activity.write.mode("errorifexists")
    if partition_by_date:
        activity = activity.withColumn("event_date", F.to_date("event_ts"))
        writer = activity.write.mode("errorifexists").partitionBy("event_date")
    writer.parquet(target)
    return spark.read.schema(ACTIVITY).parquet(target).select(*ACTIVITY_COLUMNS)


def preview_activity(spark: SparkSession, warehouse: str, n: int = 20) -> DataFrame:
    """The first ``n`` activity rows ordered by every column, nulls first."""
    rows = ranking.first_rows(activity_table(spark, warehouse), n, ACTIVITY_COLUMNS)
    return rows.select(*ACTIVITY_COLUMNS[:9])


def logs_with_products(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every log, of any action, joined to its catalog product."""
    logs, products, _ = read_inputs(spark, warehouse)
    return joins.join_products(logs, products)


def purchase_details(spark: SparkSession, warehouse: str) -> DataFrame:
    """Purchases with their product details, ordered by product name."""
    logs, products, _ = read_inputs(spark, warehouse)
    return joins.purchase_details(logs, products)


def line_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """One priced row per purchase line, before any customer join."""
    logs, products, _ = read_inputs(spark, warehouse)
    return joins.line_sales(logs, products)


def purchase_amounts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Activity purchases with amount = quantity x price."""
    return reports.purchase_amounts(activity_table(spark, warehouse))


def activity_with_product_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every activity row with the total sales of its product."""
    logs, products, customers = read_inputs(spark, warehouse)
    activity = joins.denormalize(logs, products, customers)
    return joins.activity_with_product_sales(
        activity, joins.product_sales_by_number(logs, products))


# -- reports -------------------------------------------------------------------
# Those that take ``activity`` read it instead of the warehouse. It holds rows of ``activity_for``,
# stored once for several reports.

def action_counts(spark: SparkSession, warehouse: str, activity: DataFrame | None = None) -> DataFrame:
    """Activity rows per exact action text, most frequent first."""
    return reports.action_counts(activity or activity_for(spark, warehouse, ["action"]))


def action_share(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each action's percentage of the activity rows with an action."""
    return reports.action_share(activity_for(spark, warehouse, ["action"]))


def total_sales(spark: SparkSession, warehouse: str, activity: DataFrame | None = None) -> DataFrame:
    """The sum of all purchase amounts in the activity table."""
    return reports.total_sales(activity or activity_for(spark, warehouse, ["action"]))


def product_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sales per catalog product before the customer join."""
    logs, products, _ = read_inputs(spark, warehouse)
    return reports.product_sales(logs, products, joins.line_sales(logs, products))


def revenue_by_product(spark: SparkSession, warehouse: str, activity: DataFrame | None = None) -> DataFrame:
    """Purchase revenue per product number, ascending by product."""
    return reports.revenue_by_product(
        activity or activity_for(spark, warehouse, ["action", "product_id"]))


def revenue_by_category(spark: SparkSession, warehouse: str, activity: DataFrame | None = None) -> DataFrame:
    """Purchase revenue per category text, ascending, null first."""
    return reports.revenue_by_category(
        activity or activity_for(spark, warehouse, ["action", "category"]))


def spend_by_customer(spark: SparkSession, warehouse: str, activity: DataFrame | None = None) -> DataFrame:
    """Purchase amount per customer code."""
    return reports.spend_by_customer(activity or activity_for(spark, warehouse, ["action"]))


def top_products(spark: SparkSession, warehouse: str, k: int = 1) -> DataFrame:
    """The ``k`` products with the highest revenue."""
    by_product = reports.revenue_by_product(
        activity_for(spark, warehouse, ["action", "product_id"]))
    return ranking.top_k(by_product, "total_sale", ["product_id"], k)


def top_customers(spark: SparkSession, warehouse: str, k: int = 10) -> DataFrame:
    """The ``k`` customers who spent the most."""
    spend = reports.spend_by_customer(activity_for(spark, warehouse, ["action"]))
    return ranking.top_k(spend, "total_purchase", ["customer_id"], k)


def top_categories(spark: SparkSession, warehouse: str, k: int = 1) -> DataFrame:
    """The ``k`` categories with the highest revenue."""
    activity = activity_for(spark, warehouse, ["action", "category"])
    by_category = reports.revenue_by_category(activity) \
        .withColumnRenamed("total_sale_by_category", "revenue")
    return ranking.top_k(by_category, "revenue", ["category"], k)


def top_customers_named(spark: SparkSession, warehouse: str, k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders with their names."""
    spend = reports.spend_by_named_customer(
        activity_for(spark, warehouse, ["action", "first_name", "last_name"]))
    return ranking.top_k(spend, "total_spending",
                         ["customer_id", "first_name", "last_name"], k)


def _with_product_sales(spark: SparkSession, warehouse: str, dims: list[str]) -> DataFrame:
    """Activity (row-level or pre-aggregated over ``dims``) with the total
    sales of each row's product; products without a purchase drop out."""
    logs, products, _ = read_inputs(spark, warehouse)
    activity = activity_for(spark, warehouse, dims + ["product_id"])
    return activity.join(joins.product_sales_by_number(logs, products), "product_id")


def top_categories_weighted(spark: SparkSession, warehouse: str, k: int = 1) -> DataFrame:
    """Top category where every activity row adds its product's total sales."""
    weighted = _with_product_sales(spark, warehouse, ["category"])
    return ranking.top_k(reports.weighted_category_revenue(weighted), "revenue", ["category"], k)


def top_customers_weighted(spark: SparkSession, warehouse: str, k: int = 10) -> DataFrame:
    """Top customers where each action adds that product's total sales."""
    weighted = _with_product_sales(spark, warehouse, ["first_name", "last_name"])
    spending = reports.weighted_customer_spending(weighted)
    return ranking.top_k(spending, "total_spending",
                         ["customer_id", "first_name", "last_name"], k)


def distinct_viewers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Customer codes with at least one matched view."""
    return reports.distinct_viewers(activity_for(spark, warehouse, ["action"]))


def unique_customers(spark: SparkSession, warehouse: str, activity: DataFrame | None = None) -> DataFrame:
    """The number of distinct customers with a matched view."""
    return reports.unique_customers(activity or activity_for(spark, warehouse, ["action"]))


def approx_unique_viewers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimated distinct viewers (exact when the estimate is small)."""
    return reports.approx_unique_viewers(
        activity_for(spark, warehouse, ["action"]))


def approx_viewers_per_product(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimated distinct viewers per viewed product."""
    return reports.approx_viewers_per_product(
        activity_for(spark, warehouse, ["action", "product_id"]))


def product_funnel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Views, cart additions, purchases, units and revenue per product."""
    return reports.product_funnel(
        activity_for(spark, warehouse, ["action", "product_id"]))


def category_funnel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Views, cart additions, purchases, units and revenue per category."""
    return reports.category_funnel(
        activity_for(spark, warehouse, ["action", "category"]))


def customer_activity_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Actions by kind, spend and first and last event per customer."""
    return reports.customer_activity_summary(
        activity_for(spark, warehouse, ["action"]))


def daily_activity_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Actions, visitors, purchases and revenue per event date."""
    return reports.daily_activity(
        activity_for(spark, warehouse, ["action", "event_date"]))


def hourly_action_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Activity rows per hour of the day and action: when visitors browse
    and when they buy."""
    return reports.hourly_action_mix(
        activity_for(spark, warehouse, ["action", "event_hour"]))


def product_sales_gap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per product number: sales before and after the customer join."""
    logs, products, _ = read_inputs(spark, warehouse)
    activity = activity_for(spark, warehouse, ["action", "product_id"])
    return reports.product_sales_gap(joins.product_sales_by_number(logs, products), activity)


def activity_reports(spark: SparkSession, warehouse: str, activity_path: str | None = None,
                     k: int = 10) -> DataFrame:
    """Store the activity table once, reload it and produce the six business
    reports as one tidy frame ``(report, item, value)``.

    Reports: ``action_mix`` (rows per action), ``unique_visitors``,
    ``revenue_by_product``, ``revenue_by_category``, ``total_sales`` and
    ``top_customers`` (the ``k`` biggest spenders). Reloading the stored table
    means the reports share one join instead of recomputing it each.
    """
    if activity_path is None:
        stored = build_activity_table(spark, warehouse)
    else:
        stored = spark.read.schema(ACTIVITY).parquet(activity_path)

    def tidy(name: str, df: DataFrame, item: str | None, value: str) -> DataFrame:
        item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
        return df.select(F.lit(name).alias("report"), item_col.alias("item"),
                         F.col(value).cast(MONEY).alias("value"))

    parts = [
        tidy("action_mix", reports.action_counts(stored), "action", "n"),
        tidy("unique_visitors", reports.unique_customers(stored), None, "unique_customers"),
        tidy("revenue_by_product", reports.revenue_by_product(stored), "product_id", "total_sale"),
        tidy("revenue_by_category", reports.revenue_by_category(stored), "category",
             "total_sale_by_category"),
        tidy("total_sales", reports.total_sales(stored), None, "total_sales"),
        tidy("top_customers", ranking.top_k(reports.spend_by_customer(stored),
                                            "total_purchase", ["customer_id"], k),
             "customer_id", "total_purchase"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- data quality -----------------------------------------------------------------

def unmatched_log_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Logs and purchases by whether their product and customer are known."""
    return quality.unmatched_log_keys(*read_inputs(spark, warehouse))


def shared_log_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Log ids on more than one row, with their number of distinct rows."""
    return quality.shared_log_ids(read_table(spark, warehouse, "web_logs"))


def repeated_dimension_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Product and customer keys loaded more than once."""
    return quality.repeated_dimension_keys(read_table(spark, warehouse, "products"),
                                           read_table(spark, warehouse, "customers"))


def product_code_values(spark: SparkSession, warehouse: str) -> DataFrame:
    """How each raw product code converts to a product number and back."""
    return quality.product_code_values(read_table(spark, warehouse, "web_logs"))


LOADED_TABLES = ("web_logs", "products", "customers", "customer_registry",
                 "queue_messages", "landed_files")


def table_row_counts(spark: SparkSession, warehouse: str,
                     tables: tuple[str, ...] = LOADED_TABLES) -> DataFrame:
    """``(table_name, n)`` for each loaded table, as checked after loads."""
    out = None
    for name in tables:
        part = reports.row_count(read_table(spark, warehouse, name)) \
            .select(F.lit(name).alias("table_name"), "n")
        out = part if out is None else out.unionByName(part)
    return out


def abandoned_carts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Products that customers put in the cart and did not buy afterwards, to follow up on
    lost sales."""
    return reports.abandoned_carts(conform_web_logs(spark, warehouse))
