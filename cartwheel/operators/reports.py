"""Business reports over the activity table.

Sums of money are exact decimals: they ignore nulls and are null when nothing
non-null was summed. Every aggregate runs as a partial (map-side) aggregate
followed by one shuffle on the grouping key.

Reports accept either the row-level activity table or a *weighted* one from
``operators.activity.preaggregated_activity``, where each row stands for
``_n`` activity rows and carries their summed quantity (``_qty``) and amount
(``_amount``) and their first and last event time. All measures are additive,
so both give the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.operators.joins import purchases_only, views_only
from cartwheel.schemas import MONEY


def amount() -> Column:
    """quantity x price, null when either is null."""
    return (F.col("quantity") * F.col("price")).cast(MONEY)


def purchase_amounts(activity: DataFrame) -> DataFrame:
    """Activity purchases with ``amount``; a null quantity gives a null amount."""
    return purchases_only(activity).select(
        "log_id", "event_ts", "customer_id", "product_id", "category",
        "quantity", "price", amount().alias("amount"))


def _money_sum(c: Column | str) -> Column:
    return F.sum(c).cast(MONEY)


def _weighted(df: DataFrame) -> bool:
    return "_n" in df.columns


def rows_of(df: DataFrame) -> Column:
    """Number of activity rows."""
    return F.sum("_n") if _weighted(df) else F.count(F.lit(1))


def rows_if(df: DataFrame, cond: Column) -> Column:
    """Number of activity rows meeting ``cond``."""
    if _weighted(df):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")
    return F.count_if(cond)


def amount_sum(df: DataFrame, cond: Column | None = None) -> Column:
    """Exact sum of amounts (of rows meeting ``cond``)."""
    value = F.col("_amount") if _weighted(df) else amount()
    return _money_sum(value if cond is None else F.when(cond, value))


def quantity_sum(df: DataFrame, cond: Column | None = None) -> Column:
    value = F.col("_qty") if _weighted(df) else F.col("quantity")
    return F.sum(value if cond is None else F.when(cond, value)).cast("bigint")


def first_event(df: DataFrame) -> Column:
    return F.min("_first" if _weighted(df) else "event_ts")


def last_event(df: DataFrame) -> Column:
    return F.max("_last" if _weighted(df) else "event_ts")


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def action_counts(activity: DataFrame) -> DataFrame:
    """``(action, n)`` per exact action text, most frequent first; null
    actions left out."""
    return (activity.where(F.col("action").isNotNull())
            .groupBy("action").agg(rows_of(activity).alias("n"))
            .orderBy(F.desc("n"), F.asc("action")))


def action_share(activity: DataFrame) -> DataFrame:
    """``(action, n, pct)``: each action's percentage of all rows with an
    action, rounded half up to two decimals.

    The total is one aggregated row, broadcast to the per-action counts, so
    no step gathers the action rows into one partition.
    """
    counts = action_counts(activity)
    total = counts.agg(F.sum("n").cast("decimal(20,0)").alias("_total")).withColumn("_k", F.lit(0))
    with_total = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    exact = (F.col("n").cast("decimal(20,0)") * 100) / F.col("_total")
    return (with_total.select("action", "n", F.round(exact, 2).cast("double").alias("pct"))
            .orderBy(F.desc("n"), F.asc("action")))


def total_sales(activity: DataFrame) -> DataFrame:
    """One row, ``total_sales``: the sum of all purchase amounts."""
    return purchases_only(activity).agg(amount_sum(activity).alias("total_sales"))


def revenue_by_product(activity: DataFrame) -> DataFrame:
    """``(product_id, total_sale)`` ascending by product id."""
    return (purchases_only(activity).groupBy("product_id")
            .agg(amount_sum(activity).alias("total_sale"))
            .orderBy("product_id"))


def revenue_by_category(activity: DataFrame) -> DataFrame:
    """``(category, total_sale_by_category)`` ascending, null category first."""
    return (purchases_only(activity).groupBy("category")
            .agg(amount_sum(activity).alias("total_sale_by_category"))
            .orderBy(F.asc_nulls_first("category")))


def spend_by_customer(activity: DataFrame) -> DataFrame:
    """``(customer_id, total_purchase)`` per customer with a purchase."""
    return (purchases_only(activity).groupBy("customer_id")
            .agg(amount_sum(activity).alias("total_purchase")))


def spend_by_named_customer(activity: DataFrame) -> DataFrame:
    """``(customer_id, first_name, last_name, total_spending)``; a customer id
    loaded with two names forms two groups."""
    return (purchases_only(activity)
            .groupBy("customer_id", "first_name", "last_name")
            .agg(amount_sum(activity).alias("total_spending")))


def product_sales(logs: DataFrame, products: DataFrame, line_sales_df: DataFrame) -> DataFrame:
    """``(sales, product_id, product_name)`` per catalog product with a
    purchase, before any customer join, so unknown customers still count."""
    return (line_sales_df.groupBy("product_id", "product_name")
            .agg(_money_sum("sales").alias("sales"))
            .select("sales", "product_id", "product_name"))


def distinct_viewers(activity: DataFrame) -> DataFrame:
    """The distinct customer codes with at least one matched view."""
    return views_only(activity).select("customer_id").distinct()


def unique_customers(activity: DataFrame) -> DataFrame:
    """One row, ``unique_customers``: the exact number of distinct viewers."""
    return views_only(activity).agg(
        F.count_distinct("customer_id").alias("unique_customers"))


# Nominal entries of a theta sketch as a power of two: counts are exact up to
# about 16,000 distinct values and within 1% or so beyond.
SKETCH_SIZE = 14


def _estimate(value: str) -> Column:
    sketch = F.theta_sketch_agg(value, SKETCH_SIZE)
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx")


def approx_unique_viewers(activity: DataFrame) -> DataFrame:
    """One row, ``viewers_approx``: the estimated number of distinct viewers."""
    return views_only(activity).agg(_estimate("customer_id")) \
        .withColumnRenamed("approx", "viewers_approx")


def approx_viewers_per_product(activity: DataFrame) -> DataFrame:
    """``(product_id, viewers_approx)`` per viewed product."""
    return views_only(activity).groupBy("product_id").agg(_estimate("customer_id")) \
        .withColumnRenamed("approx", "viewers_approx")


def _funnel_measures(df: DataFrame) -> list[Column]:
    action = F.col("action")
    purchase = action == "purchase"
    return [
        rows_if(df, action == "view").alias("views"),
        rows_if(df, action == "add_to_cart").alias("carts"),
        rows_if(df, purchase).alias("purchases"),
        quantity_sum(df, purchase).alias("units"),
        amount_sum(df, purchase).alias("revenue"),
    ]


def product_funnel(activity: DataFrame) -> DataFrame:
    """Per product: views, cart additions, purchases, units and revenue."""
    return activity.groupBy("product_id").agg(*_funnel_measures(activity))


def category_funnel(activity: DataFrame) -> DataFrame:
    """Per category text (null is one group): the same funnel measures."""
    return activity.groupBy("category").agg(*_funnel_measures(activity))


def customer_activity_summary(activity: DataFrame) -> DataFrame:
    """Per customer: actions by kind, spend and first and last event time."""
    action = F.col("action")
    purchase = action == "purchase"
    return activity.groupBy("customer_id").agg(
        rows_of(activity).alias("actions"),
        rows_if(activity, action == "view").alias("views"),
        rows_if(activity, action == "add_to_cart").alias("carts"),
        rows_if(activity, purchase).alias("purchases"),
        amount_sum(activity, purchase).alias("spend"),
        first_event(activity).alias("first_event"),
        last_event(activity).alias("last_event"),
    )


def _sales_added(df: DataFrame) -> Column:
    """Product sales added by the activity rows a row stands for."""
    if _weighted(df):
        return F.col("_n") * F.col("product_sales")
    return F.col("product_sales")


def weighted_category_revenue(weighted: DataFrame) -> DataFrame:
    """``(category, revenue)``: every activity row adds its product's total
    sales to its category."""
    return weighted.groupBy("category").agg(_money_sum(_sales_added(weighted)).alias("revenue"))


def weighted_customer_spending(weighted: DataFrame) -> DataFrame:
    """``(customer_id, first_name, last_name, total_spending)``: each of a
    customer's actions adds that product's total sales."""
    return (weighted.groupBy("customer_id", "first_name", "last_name")
            .agg(_money_sum(_sales_added(weighted)).alias("total_spending")))


def product_sales_gap(sales_all: DataFrame, activity: DataFrame) -> DataFrame:
    """Per product number with a catalog-joined purchase: sales before the
    customer join, sales after it, and the difference (null sums as 0)."""
    known = (purchases_only(activity).groupBy("product_id")
             .agg(amount_sum(activity).alias("sales_known")))
    both = sales_all.withColumnRenamed("product_sales", "sales_all") \
        .join(known, "product_id", "left")
    gap = (F.coalesce(F.col("sales_all"), F.lit(0)) -
           F.coalesce(F.col("sales_known"), F.lit(0))).cast(MONEY)
    return both.select("product_id", "sales_all", "sales_known", gap.alias("gap"))


def daily_activity(activity: DataFrame) -> DataFrame:
    """Per event date (null for rows without a valid time): actions, views,
    cart additions, purchases, distinct viewing customers and revenue."""
    action = F.col("action")
    purchase = action == "purchase"
    if "event_date" not in activity.columns:
        activity = activity.withColumn("event_date", F.to_date("event_ts"))
    return activity.groupBy("event_date").agg(
        rows_of(activity).alias("actions"),
        rows_if(activity, action == "view").alias("views"),
        rows_if(activity, action == "add_to_cart").alias("carts"),
        rows_if(activity, purchase).alias("purchases"),
        F.count_distinct(F.when(action == "view", F.col("customer_id"))).alias("visitors"),
        amount_sum(activity, purchase).alias("revenue"),
    )


def hourly_action_mix(activity: DataFrame) -> DataFrame:
    """``(event_hour, action, n)``: activity rows per hour of the day (0-23)
    and exact action text, for rows with a valid time and an action."""
    if "event_hour" not in activity.columns:
        activity = activity.withColumn("event_hour", F.hour("event_ts"))
    return (activity.where(F.col("event_hour").isNotNull() & F.col("action").isNotNull())
            .groupBy("event_hour", "action").agg(rows_of(activity).alias("n"))
            .orderBy("event_hour", F.desc("n"), "action"))


def abandoned_carts(logs: DataFrame) -> DataFrame:
    """Per customer and product, the cart additions without a purchase of that product at the
    same time or later.

    ``logs`` are conformed web logs; rows without a customer, product number or time are left
    out. One purchase settles all earlier additions, whatever the quantities."""
    pair = Window.partitionBy("customer_id", "product_id")
    known = logs.where("action IN ('add_to_cart', 'purchase') AND customer_id IS NOT NULL"
                       " AND product_id IS NOT NULL AND event_ts IS NOT NULL")
    bought = F.max(F.when(F.col("action") == "purchase", F.col("event_ts"))).over(pair)
    return (known.withColumn("bought", bought)
            .where("action = 'add_to_cart' AND (bought IS NULL OR event_ts > bought)")
            .groupBy("customer_id", "product_id")
            .agg(F.count("*").alias("additions"), F.sum("quantity").cast("long").alias("units"),
                 F.min("event_ts").alias("first_added"), F.max("event_ts").alias("last_added")))


def sum_at_price_of_the_time(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """``(product_id, purchases, units, sales)`` with each purchase at the price that held then.

    ``purchases`` has one row per product and ``event_ts`` with ``purchases`` and ``units``;
    ``history`` has ``valid_from`` (null: from the start) and ``price``, once per product and time.

    The price at the start of each day with purchases is looked up first. Purchases then need only
    the listings of their own day, so the purchases of a hot product are spread over its days.
    """
    def with_last_price(rows: DataFrame, *keys: str) -> DataFrame:
        # At equal times a listing comes first. The struct keeps a listing without a price.
        order = Window.partitionBy(*keys).orderBy(F.col("at").asc_nulls_first(), F.col("listing").isNull())
        return rows.withColumn("listing", F.last("listing", ignorenulls=True).over(order))

    listings = history.select("product_id", F.to_date("valid_from").alias("day"), F.col("valid_from").alias("at"),
                              F.struct("price").alias("listing"))
    sold = purchases.withColumn("day", F.to_date("event_ts")).withColumnRenamed("event_ts", "at")
    days = sold.select("product_id", "day").distinct().select(
        "product_id", "day", F.col("day").cast("timestamp_ntz").alias("at"), F.lit(True).alias("opening"))
    openings = with_last_price(days.unionByName(listings, allowMissingColumns=True), "product_id").where("opening")
    rows = (sold.unionByName(openings.drop("opening"), allowMissingColumns=True)
            .unionByName(listings.where("day is not null"), allowMissingColumns=True))
    priced = with_last_price(rows, "product_id", "day").where("purchases is not null")
    return priced.groupBy("product_id").agg(
        F.sum("purchases").alias("purchases"), F.sum("units").alias("units"),
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("listing.price")).cast(MONEY).alias("sales"))
