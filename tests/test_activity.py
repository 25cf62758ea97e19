"""Activity jobs: a hand-worked fixture, reference SQL over the shared test
tables, invariants between reports, result order, and approximate counts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from conftest import make_warehouse
from oracle import diff, duck_rows, same_rows

from cartwheel.plans import activity_reports as act
from cartwheel.plans import activity_sql as sql

# Job and reference SQL per report.
CHECKED = {
    "action_counts": (act.action_counts, sql.ACTION_COUNTS_SQL),
    "action_share": (act.action_share, sql.ACTION_SHARE_SQL),
    "total_sales": (act.total_sales, sql.TOTAL_SALES_SQL),
    "product_sales": (act.product_sales, sql.PRODUCT_SALES_SQL),
    "revenue_by_product": (act.revenue_by_product, sql.REVENUE_BY_PRODUCT_SQL),
    "revenue_by_category": (act.revenue_by_category, sql.REVENUE_BY_CATEGORY_SQL),
    "spend_by_customer": (act.spend_by_customer, sql.SPEND_BY_CUSTOMER_SQL),
    "top_products": (act.top_products, sql.TOP_PRODUCTS_SQL),
    "top_customers": (act.top_customers, sql.TOP_CUSTOMERS_SQL),
    "top_categories": (act.top_categories, sql.TOP_CATEGORIES_SQL),
    "top_customers_named": (act.top_customers_named, sql.TOP_CUSTOMERS_NAMED_SQL),
    "top_categories_weighted": (act.top_categories_weighted, sql.TOP_CATEGORIES_WEIGHTED_SQL),
    "top_customers_weighted": (act.top_customers_weighted, sql.TOP_CUSTOMERS_WEIGHTED_SQL),
    "preview_activity": (act.preview_activity, sql.PREVIEW_ACTIVITY_SQL),
    "conform_web_logs": (act.conform_web_logs, sql.CONFORM_WEB_LOGS_SQL),
    "web_log_rejects": (act.web_log_rejects, sql.WEB_LOG_REJECTS_SQL),
    "clean_web_logs": (act.clean_web_logs, sql.CLEAN_WEB_LOGS_SQL),
    "logs_with_products": (act.logs_with_products, sql.LOGS_WITH_PRODUCTS_SQL),
    "purchase_details": (act.purchase_details, sql.PURCHASE_DETAILS_SQL),
    "line_sales": (act.line_sales, sql.LINE_SALES_SQL),
    "purchase_amounts": (act.purchase_amounts, sql.PURCHASE_AMOUNTS_SQL),
    "activity_with_product_sales": (act.activity_with_product_sales, sql.ACTIVITY_WITH_PRODUCT_SALES_SQL),
    "table_row_counts": (act.table_row_counts, sql.TABLE_ROW_COUNTS_SQL),
    "product_code_values": (act.product_code_values, sql.PRODUCT_CODE_VALUES_SQL),
    "distinct_viewers": (act.distinct_viewers, sql.DISTINCT_VIEWERS_SQL),
    "unique_customers": (act.unique_customers, sql.UNIQUE_CUSTOMERS_SQL),
    "build_activity_table": (act.build_activity_table, sql.BUILD_ACTIVITY_TABLE_SQL),
    "product_funnel": (act.product_funnel, sql.PRODUCT_FUNNEL_SQL),
    "category_funnel": (act.category_funnel, sql.CATEGORY_FUNNEL_SQL),
    "customer_activity_summary": (act.customer_activity_summary, sql.CUSTOMER_ACTIVITY_SUMMARY_SQL),
    "unmatched_log_keys": (act.unmatched_log_keys, sql.UNMATCHED_LOG_KEYS_SQL),
    "product_sales_gap": (act.product_sales_gap, sql.PRODUCT_SALES_GAP_SQL),
    "shared_log_ids": (act.shared_log_ids, sql.SHARED_LOG_IDS_SQL),
    "repeated_dimension_keys": (act.repeated_dimension_keys, sql.REPEATED_DIMENSION_KEYS_SQL),
    "daily_activity_rollup": (act.daily_activity_rollup, sql.DAILY_ACTIVITY_ROLLUP_SQL),
    "hourly_action_mix": (act.hourly_action_mix, sql.HOURLY_ACTION_MIX_SQL),
    "abandoned_carts": (act.abandoned_carts, sql.ABANDONED_CARTS_SQL),
}


def check_against_sql(spark, name, folder):
    job, query = CHECKED[name]
    df = job(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(query, folder)
    assert df.columns == cols
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_sql_at_sf001(spark, sf001, name):
    check_against_sql(spark, name, sf001)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_sql_on_odd_rows(spark, odd, name):
    check_against_sql(spark, name, odd)


SHUFFLED = ["action_counts", "action_share", "total_sales", "revenue_by_product",
                 "revenue_by_category", "spend_by_customer", "top_products", "top_customers",
                 "top_categories", "top_customers_named", "distinct_viewers", "unique_customers",
                 "product_funnel", "category_funnel", "customer_activity_summary",
                 "daily_activity_rollup", "hourly_action_mix", "product_sales_gap",
                 "top_categories_weighted",
                 "top_customers_weighted"]


@pytest.fixture
def large_dimensions(spark):
    """Make every table count as too large to broadcast."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("name", SHUFFLED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shuffled_joins_match_sql(spark, request, large_dimensions, folder, name):
    check_against_sql(spark, name, request.getfixturevalue(folder))


# A hand-worked fixture: row 9 is a purchase without quantity, row 10 has an
# unknown product, row 11 an unknown customer, row 12 a malformed code.
# Names and contact details are made up for the test.
PRODUCTS = [(1, "Product 1", "Sports", D("10.00")), (2, "Product 2", "Books", D("25.50")),
            (3, "Product 3", "Books", D("100.00")), (10, "Product 10", "Clothing", D("40.00")),
            (11, "Product 11", "Electronics", D("15.00")),
            (12, "Product 12", "Home Appliances", D("99.99"))]
CUSTOMERS = [("CUST1", "Ada", "Stone", "c1@example.com", "555-0101"),
             ("CUST2", "Bo", "O'Neil", "c2@example.com", "555-0102"),
             ("CUST3", "Cy", "Stone", "c3@example.com", "555-0103"),
             ("CUST4", "Di", "Park", "c4@example.com", "555-0104"),
             ("CUST5", "Eve", "Moss", "c5@example.com", "555-0105")]
LOGS = [(1, "2023-08-02 10:00:01", "CUST1", "PROD001", "view", None),
        (2, "2023-08-02 10:00:02", "CUST1", "PROD001", "add_to_cart", 2),
        (3, "2023-08-02 10:00:03", "CUST1", "PROD001", "purchase", 10),
        (4, "2023-08-02 10:00:04", "CUST2", "PROD002", "purchase", 2),
        (5, "2023-08-02 10:00:05", "CUST2", "PROD010", "purchase", 1),
        (6, "2023-08-02 10:00:06", "CUST3", "PROD003", "purchase", 1),
        (7, "2023-08-02 10:00:07", "CUST4", "PROD001", "view", None),
        (8, "2023-08-02 10:00:08", "CUST4", "PROD001", "view", None),
        (9, "2023-08-02 10:00:09", "CUST4", "PROD011", "purchase", None),
        (10, "2023-08-02 10:00:10", "CUST3", "PROD000", "view", None),
        (11, "2023-08-02 10:00:11", "CUST9", "PROD010", "purchase", 2),
        (12, "2023-08-02 10:00:12", "CUST2", "PROD7", "purchase", 1)]


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    return make_warehouse(spark, folder, {"web_logs": LOGS, "products": PRODUCTS,
                                          "customers": CUSTOMERS})


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_hand_row_counts(spark, hand):
    assert act.logs_with_products(spark, hand).count() == 10
    assert act.purchase_details(spark, hand).count() == 6
    assert act.line_sales(spark, hand).count() == 6
    assert act.activity_table(spark, hand).count() == 9


def test_hand_sales_before_and_after_customer_join(spark, hand):
    assert sorted((r[1], r[0]) for r in rows(act.product_sales(spark, hand))) == [
        (1, D("100.00")), (2, D("51.00")), (3, D("100.00")), (10, D("120.00")), (11, None)]
    assert rows(act.revenue_by_product(spark, hand)) == [
        (1, D("100.00")), (2, D("51.00")), (3, D("100.00")), (10, D("40.00")), (11, None)]
    assert rows(act.revenue_by_category(spark, hand)) == [
        ("Books", D("151.00")), ("Clothing", D("40.00")), ("Electronics", None),
        ("Sports", D("100.00"))]


def test_hand_action_mix_and_visitors(spark, hand):
    assert rows(act.action_counts(spark, hand)) == [("purchase", 5), ("view", 3), ("add_to_cart", 1)]
    assert rows(act.action_share(spark, hand)) == [
        ("purchase", 5, 55.56), ("view", 3, 33.33), ("add_to_cart", 1, 11.11)]
    assert rows(act.unique_customers(spark, hand)) == [(2,)]
    assert rows(act.total_sales(spark, hand)) == [(D("291.00"),)]


def test_hand_rankings_break_ties_by_key(spark, hand):
    assert rows(act.top_products(spark, hand)) == [(1, D("100.00"))]
    assert rows(act.top_customers(spark, hand)) == [
        ("CUST1", D("100.00")), ("CUST3", D("100.00")), ("CUST2", D("91.00")), ("CUST4", None)]
    assert rows(act.top_categories(spark, hand)) == [("Books", D("151.00"))]


def test_hand_weighted_reports(spark, hand):
    assert rows(act.top_categories_weighted(spark, hand)) == [("Sports", D("500.00"))]
    assert [(r[0], r[3]) for r in rows(act.top_customers_weighted(spark, hand))] == [
        ("CUST1", D("300.00")), ("CUST4", D("200.00")), ("CUST2", D("171.00")),
        ("CUST3", D("100.00"))]


def test_hand_rejects(spark, hand):
    assert [(r[0], r[-1]) for r in rows(act.web_log_rejects(spark, hand))] == [(12, "bad_product")]


def test_reports_agree_with_total(spark, sf001):
    total = act.total_sales(spark, sf001).first()[0]
    assert sum(r[1] or 0 for r in rows(act.revenue_by_product(spark, sf001))) == total
    assert sum(r[1] or 0 for r in rows(act.revenue_by_category(spark, sf001))) == total
    assert sum(r[1] or 0 for r in rows(act.spend_by_customer(spark, sf001))) == total
    with_action = act.activity_table(spark, sf001).where("action IS NOT NULL").count()
    assert sum(r[1] for r in rows(act.action_counts(spark, sf001))) == with_action


def test_sorted_outputs(spark, odd):
    ids = [r[0] for r in rows(act.revenue_by_product(spark, odd))]
    assert ids == sorted(ids)
    cats = [r[0] for r in rows(act.revenue_by_category(spark, odd))]
    assert cats[0] is None or None not in cats
    names = [r[6] for r in rows(act.purchase_details(spark, odd))]
    assert names == sorted(names, key=lambda s: s.encode())
    counts = [r[1] for r in rows(act.action_counts(spark, odd))]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_viewers_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = act.unique_customers(spark, path).first()[0]
    approx = act.approx_unique_viewers(spark, path).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    exact_per = {r[0]: r[1] for r in duck_rows(
        sql.with_activity("SELECT product_id, COUNT(DISTINCT customer_id) FROM activity "
                          "WHERE action = 'view' GROUP BY product_id"), path)[1]}
    approx_per = {r[0]: r[1] for r in rows(act.approx_viewers_per_product(spark, path))}
    assert approx_per.keys() == exact_per.keys()
    assert all(abs(approx_per[k] - v) <= 0.05 * v for k, v in exact_per.items())


def test_activity_reports_bundle(spark, hand):
    out = {(r[0], r[1]): r[2] for r in rows(act.activity_reports(spark, hand))}
    assert out[("total_sales", None)] == D("291.00")
    assert out[("unique_visitors", None)] == 2
    assert out[("action_mix", "purchase")] == 5
    assert out[("revenue_by_category", "Books")] == D("151.00")
    assert out[("top_customers", "CUST2")] == D("91.00")


def test_conform_wide_product_numbers(spark, hand):
    wide = {r[0]: r[3] for r in rows(act.conform_web_logs(spark, hand, width=None))}
    assert wide[12] == 7 and wide[1] == 1


def test_approximate_viewers_zero_without_views(spark, hand):
    from cartwheel.operators import reports
    no_views = act.activity_table(spark, hand).where("action <> 'view'")
    assert rows(reports.approx_unique_viewers(no_views)) == [(0.0,)]
    assert rows(reports.approx_viewers_per_product(no_views)) == []


def test_hot_customer(spark, tmp_path_factory):
    # Made-up logs in which one customer holds a third of all rows, with a
    # customer id loaded twice and some unknown customers.
    import random
    rnd = random.Random(3)
    customers = [(f"CUST{i}", f"F{i}", f"L{i}", None, None) for i in range(1, 40)]
    customers.append(("CUST2", "F2b", "L2b", None, None))
    products = [(i, f"Product {i}", ["Books", "Toys", None][i % 3], D(f"{i}.50")) for i in range(1, 30)]
    logs = []
    for n in range(3000):
        cust = "CUST1" if n % 3 == 0 else f"CUST{rnd.randint(1, 45)}"
        action = rnd.choice(["view", "add_to_cart", "purchase", "Purchase"])
        qty = rnd.choice([None, 1, 2, 5]) if action != "view" else None
        logs.append((n, f"2023-08-{rnd.randint(1, 31):02d} 10:00:00", cust,
                     f"PROD{rnd.randint(0, 31):03d}", action, qty))
    folder = make_warehouse(spark, str(tmp_path_factory.mktemp("hot")),
                            {"web_logs": logs, "products": products, "customers": customers})
    for name in ["spend_by_customer", "revenue_by_category", "customer_activity_summary",
                 "top_customers_named", "top_categories_weighted", "daily_activity_rollup"]:
        job, query = CHECKED[name]
        cols, want = duck_rows(query, folder)
        got = rows(job(spark, folder))
        assert same_rows(got, want), (name, diff(got, want))


def test_cleaned_logs(spark, tmp_path_factory, scratch):
    # Made-up logs with misspelt values; row 1 comes three times in different spellings.
    logs = [(1, "2023-08-02 10:00:01", "CUST1", "PROD1001", "add_to_cart", 2),
            (1, " 2023-08-02T10:00:01 ", "cust1 ", " prod1001", "Add-To-Cart ", 2),
            (1, "2023-08-02 10:00:01", "CUST1", "P-1001", "add_to_cart", 2),
            (1, "2023-08-02 10:00:01", "CUST1", "PROD1001", "view", None),
            (2, "2023-02-30 10:00:01", "CUST1", "PROD001", "view", None),
            (3, "2023-08-02 10:00:01", None, "PROD001", "view", None),
            (4, "2023-08-02 10:00:01", "CUST1", "PROD99999999999", "view", None),
            (5, "2023-08-02 10:00:01", "CUST1", "PROD1\n", "view", None),
            (6, "2023-08-02 10:00:01", "CUST1", "PROD001", None, None),
            (7, None, None, None, "refund", 1)]
    folder = make_warehouse(spark, str(tmp_path_factory.mktemp("misspelt")), {"web_logs": logs, "products": [], "customers": []})
    got = rows(act.clean_web_logs(spark, folder, scratch + "/clean"))
    time = dt.datetime(2023, 8, 2, 10, 0, 1)
    assert same_rows(got, [(1, time, "CUST1", 1001, "add_to_cart", 2), (1, time, "CUST1", 1001, "view", None)])
    aside = rows(spark.read.parquet(scratch + "/clean/quarantine"))
    reasons = ["bad_time", "no_customer", "bad_product", "bad_product", "bad_action", "bad_time"]
    assert same_rows(aside, [(*log, why) for log, why in zip(logs[4:], reasons, strict=True)])


def test_activity_table_partitioned_by_date(spark, odd, scratch):
    target = scratch + "/activity"
    stored = act.build_activity_table(spark, odd, target, partition_by_date=True)
    cols, want = duck_rows(sql.BUILD_ACTIVITY_TABLE_SQL, odd)
    assert stored.columns == cols
    assert same_rows(rows(stored), want)
    import os
    folders = [d for d in os.listdir(target) if d.startswith("event_date=")]
    assert "event_date=2023-08-15" in folders
    # a date filter reads one folder
    one_day = spark.read.parquet(target).where("event_date = DATE'2023-08-15'")
    assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().executedPlan().toString()
