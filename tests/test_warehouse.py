"""Landed files flow into the warehouse; the uploads are made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import random
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import make_warehouse

from cartwheel.plans import warehouse
from cartwheel.sources.tables import read_table

T0 = dt.datetime(2023, 8, 5)


def test_landed_parquet_products(spark, scratch):
    file = io.BytesIO()
    pq.write_table(pa.table({"product_id": [1, 2], "product_name": ["Mug", "Pen, red"],
                             "category": [None, "Office"], "price": [3.0, None]}), file)
    damaged = bytearray(file.getvalue())
    damaged[4:40] = b"\xff" * 36  # the first page, which only reading the values shows
    rows = [("in/product_a.parquet", T0, 1, file.getvalue()), ("in/product_b.parquet", T0, 1, b"PAR1 cut short"),
            ("in/product_c.parquet", T0, 1, bytes(damaged))]
    make_warehouse(spark, scratch, {"landed_parquet_files": rows})
    found = warehouse.load_parquet_uploads(spark, scratch).orderBy("record_no").collect()
    assert [(r["record_no"], r["fields"], r["reason"]) for r in found] == [
        (1, ["1", "Mug", "", "3.0"], None), (2, ["2", "Pen, red", "Office", ""], "bad_price")]


def test_landed_reports_share_stored_activity(spark, scratch):
    """Odd logs count as in each report of its own, and the reports don't read the logs again."""
    logs = [(k, "2023-08-01 10:00:00", customer, product, action, quantity) for k, (customer, product, action, quantity) in enumerate([
        ("CUST1", "PROD001", "purchase", 2), ("CUST1", "PROD001", "purchase", 2), ("CUST1", "PROD002", "purchase", None),
        ("CUST2", "PROD002", "purchase", None), ("CUST2", "PROD003", "purchase", 1), ("CUST2", "PROD001", "view", 1),
        ("CUST1", "PROD001", "view", None), ("CUST1", "PROD001", None, 1), ("CUST2", "PROD001", "", 1),
        (None, "PROD001", "purchase", 5), ("CUST9", "PROD001", "purchase", 5), ("CUST1", "PROD009", "purchase", 5), ("CUST1", None, "view", 1)])]
    wh = make_warehouse(spark, scratch + "/wh", {
        "web_logs": [*logs, logs[0]], "customers": [("CUST1", "A", "B", None, None), ("CUST1", "A", "C", None, None), ("CUST2", *[None] * 4)],
        "products": [(1, "Mug", "Home", D("3.00")), (1, "Mug", None, D("4.00")), (2, "Pen", None, D("1.50")), (3, "Cup", "Home", None)]})
    found = warehouse.landed_activity_reports(spark, wh)
    assert not any("web_logs" in file for file in found.inputFiles())
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("action_counts", "purchase", D("6.00")), ("action_counts", "view", D("2.00")), ("action_counts", "", D("1.00")),
        ("unique_customers", None, D("2.00")), ("total_sales", None, D("24.00")),
        ("revenue_by_category", None, D("24.00")), ("revenue_by_category", "Home", None),
        ("revenue_by_product", "1", D("24.00")), ("revenue_by_product", "2", None), ("revenue_by_product", "3", None),
        ("spend_by_customer", "CUST1", D("24.00")), ("spend_by_customer", "CUST2", None)], key=str)


def test_sales_at_the_price_of_the_time(spark, scratch):
    """Against a loop over all prices for each purchase; one product has most purchases."""
    dice = random.Random(11)
    catalog = [(1, "Mug", None, D("3.00")), (1, "Mug", None, D("2.00")), (2, "Pen", None, None), (5, "Cup", None, D("1.00"))]
    notices = [(product, T0 + dt.timedelta(hours=hour), D(price)) for product, hour, price in
               [(1, 0, "4.00"), (1, 5, "5.00"), (1, 5, "4.50"), (1, 50, "6.00"), (2, 30, "1.25"), (3, 40, "9.99"), (4, 1, "7.00")]]
    uploads = [(f"in/product_{k}.csv", at, 1, f"product_id,product_name,category,price\n{product},New,Home,{price}\n")
               for k, (product, at, price) in enumerate(notices)]
    logs = [(k, str(T0 + dt.timedelta(minutes=30 * dice.randint(-40, 130))), "CUST1", f"PROD00{dice.choice([1, 1, 1, 2, 3, 6])}",
             dice.choice(["purchase", "purchase", "view"]), dice.choice([None, 1, 2, 7])) for k in range(400)]
    logs += [(900, "no time", "CUST1", "PROD001", "purchase", 1), (901, str(T0), "CUST1", "PROD003", "purchase", 1),
             (902, str(T0), "CUST1", "PROD004", "purchase", None), (903, str(T0), "CUST1", None, "purchase", 1)]
    wh = make_warehouse(spark, scratch + "/wh", {"products": catalog, "web_logs": logs, "landed_files": uploads,
                                                  "landed_parquet_files": []})
    prices = [(product, dt.datetime.min, price) for product, _, _, price in catalog] + notices
    want: dict[int, list] = {}
    for _, time, _, code, action, quantity in logs:
        own = [(at, price is not None, price or 0) for product, at, price in prices if code == f"PROD00{product}"]
        if action != "purchase" or time == "no time" or not own:
            continue
        row = want.setdefault(int(code[-1]), [0, None, None, None])
        row[0] += 1
        row[1] = row[1] if quantity is None else (row[1] or 0) + quantity
        held = [p for p in own if p[0] <= dt.datetime.fromisoformat(time)]
        for place, choice in ((2, max(held, default=None)), (3, max(own))):
            if quantity is not None and choice and choice[1]:
                row[place] = (row[place] or 0) + quantity * choice[2]
    got = warehouse.sales_at_listed_price(spark, wh, scratch + "/out").collect()
    assert {r.product_id: list(r)[1:] for r in got} == want and len(got) == 4
    assert spark.read.parquet(scratch + "/out/price_history").where("product_id = 1").count() == 4


def test_linked_accounts(spark, scratch):
    """Against groups merged one by one: a chain, a phone shared by a third of all, odd values. Made up."""
    dice = random.Random(2)
    order = dice.sample(range(100, 400), 300)
    people = [(f"CUST{order[k]}", "A", "B", f"p{k}@x.org", f"555-000-{k + 1:04d}") for k in range(60)]
    people += [(f"CUST{order[k]}", "A", "B", f" P{k + 1}@X.org ", None) for k in range(59)]  # each shares the next one's
    people += [(f"CUST{order[k]}", "A", "B", " ", "+1 (555) 999-0000") for k in range(60, 160)]
    people += [(f"CUST{order[k]}", "A", "B", dice.choice([None, "", f"q{dice.randrange(90)}@x.org"]), "none") for k in range(160, 300)]
    wh = make_warehouse(spark, scratch, {"customers": people, "customer_registry": [(order[60], "A", "B", None, "5559990000")]})
    group = {person[0]: {person[0]} for person in people}
    owner: dict[str, str] = {}
    for name, _, _, email, phone in people:
        digits = "".join(c for c in phone or "" if c.isdigit())[-10:]
        for contact in filter(None, [(email or "").strip().lower(), digits]):
            one, other = group[owner.setdefault(contact, name)], group[name]
            if one is not other:
                one |= other
                for member in other:
                    group[member] = one
    got = warehouse.linked_accounts(spark, wh).collect()
    assert sorted(map(tuple, got)) == sorted((name, min(own), len(own)) for name, own in group.items())
    assert max(len(own) for own in group.values()) == 100 and len(group[f"CUST{order[0]}"]) == 60
