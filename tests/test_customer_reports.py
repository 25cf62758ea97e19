"""Visits and products bought together, against reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import pytest
from oracle import diff, duck_rows, same_rows

from cartwheel.plans import customer_reports as reports


@pytest.mark.parametrize("name, query", [("customer_visits", reports.CUSTOMER_VISITS_SQL),
                                         ("also_bought_products", reports.ALSO_BOUGHT_PRODUCTS_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, query):
    path = request.getfixturevalue(folder)
    df = getattr(reports, name)(spark, path)
    columns, want = duck_rows(query, path)
    assert df.columns == columns
    got = [tuple(r) for r in df.collect()]
    assert same_rows(got, want), diff(got, want)


LOG = "customer_id string, event_ts timestamp_ntz, action string, product_id int"


@pytest.mark.parametrize("busy", [100, 100_000])
def test_visits_of_a_busy_customer(spark, busy):
    # Logs made up for the test: most are one customer's, over two days.
    draw, start = random.Random(5), dt.datetime(2023, 8, 1, 22)
    rows = [("CUST1" if k % 10 else f"CUST{k}", start + dt.timedelta(seconds=draw.choice([k, 30 * k, 60 * k, 900 * (k % 200)])),
             draw.choice(["view", "purchase", None]), draw.choice([1, 2, 3, None])) for k in range(2000)]
    rows += [("CUST0", start, "view", 1), ("CUST0", start + dt.timedelta(minutes=30), "view", 2),
             ("CUST0", start + dt.timedelta(minutes=60, seconds=1), "view", 2), (None, start, "view", 1), ("CUST0", None, "view", 1)]
    want, last = [], {}
    for customer, at, action, product in sorted((r for r in rows if None not in r[:2]), key=lambda r: r[:2]):
        visit = last.get(customer)
        if visit is None or at - visit[2] > dt.timedelta(minutes=30):
            visit = last[customer] = [customer, at, at, Counter(), set()]
            want.append(visit)
        visit[2] = at
        visit[3][action] += 1
        visit[4].add(product)
    got = [tuple(r) for r in reports.visits(spark.createDataFrame(rows, LOG).repartition(5), busy=busy).collect()]
    assert sorted(got) == sorted((c, a, b, n.total(), n["view"], n["add_to_cart"], n["purchase"], len(p - {None}))
                                 for c, a, b, n, p in want)


@pytest.mark.parametrize("busy, shuffles", [(100_000, 1), (20, 3)])
def test_visits_shuffle_logs_of_usual_customers_once(spark, busy, shuffles):
    rows = [(f"CUST{min(k, 30)}", dt.datetime(2023, 8, 1) + dt.timedelta(minutes=20 * k), "view", k) for k in range(60)]
    found = reports.visits(spark.createDataFrame([*rows, *rows, (None, rows[0][1], "view", 1)], LOG), busy=busy)
    assert sorted((r.customer_id, r.actions, r.products) for r in found.collect()) == sorted(
        [(f"CUST{k}", 2, 1) for k in range(30)] + [("CUST30", 60, 30)])
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("hashpartitioning(customer_id") == shuffles


def test_no_visits(spark):
    assert reports.visits(spark.createDataFrame([], LOG)).collect() == []
    assert reports.visits(spark.createDataFrame([(None, None, "view", 1)], LOG)).collect() == []


def test_products_bought_together_by_a_customer_of_everything(spark):
    # Purchases made up for the test; one customer bought the whole catalog.
    draw = random.Random(6)
    rows = {("CUST1", p) for p in range(1, 300)} | {(f"CUST{draw.randrange(200)}", draw.randrange(1, 300)) for _ in range(900)}
    sets = {}
    for customer, product in rows:
        sets.setdefault(customer, set()).add(product)
    together = Counter(pair for products in sets.values() for pair in permutations(products, 2))
    want = []
    for product in range(1, 300):
        best = sorted((-together[product, other], other) for other in range(1, 300) if together[product, other])
        want += [(product, rank, other, -n) for rank, (n, other) in enumerate(best[:4], 1)]
    bought = spark.createDataFrame([*rows, *rows], "customer_id string, product_id int").repartition(5)
    assert sorted(map(tuple, reports.also_bought(bought, k=4).collect())) == want
