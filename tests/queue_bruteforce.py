"""Brute-force Python versions of the queue jobs, built on the json module."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re

TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def decode(body):
    """The six fields of a valid body, or None."""
    if body is None:
        return None
    try:
        v = json.loads(body, object_pairs_hook=_no_dupes, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None
    lid = v.get("log_id")
    if isinstance(lid, bool) or not isinstance(lid, int) or not (-2 ** 63 <= lid < 2 ** 63):
        return None
    q = v.get("quantity")
    if q is not None and (isinstance(q, bool) or not isinstance(q, int) or not (-2 ** 31 <= q < 2 ** 31)):
        return None
    for k in ("timestamp", "customer_id", "product_id", "action"):
        if v.get(k) is not None and not isinstance(v.get(k), str):
            return None
    return {k: v.get(k) for k in ("log_id", "timestamp", "customer_id", "product_id", "action", "quantity")}


def parse_time(s):
    if s is None or not TIME.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        if r["message_id"] not in seen:
            seen.add(r["message_id"])
            out.append(r)
    return out


def decoded(rows):
    out = []
    for r in distinct(rows):
        d = decode(r["body"])
        if d is not None:
            out.append((r, d))
    return out


def decode_rows(rows):
    return [(r["message_id"], r["enqueued_at"], d["log_id"], parse_time(d["timestamp"]),
             d["customer_id"], d["product_id"], d["action"], d["quantity"]) for r, d in decoded(rows)]


def rejects(rows):
    return [(r["message_id"], r["enqueued_at"], r["body"]) for r in distinct(rows)
            if decode(r["body"]) is None]


def web_logs(rows, null_quantity="keep"):
    out = []
    for m, ea, lid, ts, c, p, a, q in decode_rows(rows):
        if q is None and null_quantity == "reject":
            continue
        if q is None and null_quantity == "one":
            q = 1
        out.append((m, lid, ts, c, p, a, q))
    return out


def archive(rows, threshold=50):
    size = threshold + 1
    msgs = sorted(decode_rows(rows), key=lambda t: (t[1], t[0]))
    full = len(msgs) // size
    return [((i // size) + 1, m[0], m[1]) for i, m in enumerate(msgs[:full * size])]


def product_number(code):
    if code is None:
        return None
    tail = code[-3:].strip(" ")
    if not INTEGER.match(tail):
        return None
    n = int(tail)
    return n if -2 ** 31 <= n < 2 ** 31 else None


def action_counts(rows):
    counts = {}
    for r, d in decoded(rows):
        if d["action"] is not None:
            counts[d["action"]] = counts.get(d["action"], 0) + 1
    return list(counts.items())


def revenue_by_product(rows, products):
    by_id = {}
    for p in products:
        by_id.setdefault(p["product_id"], []).append(p["price"])
    acc = {}
    for r, d in decoded(rows):
        if d["action"] != "purchase":
            continue
        pn = product_number(d["product_id"])
        for price in by_id.get(pn, []):
            a = acc.setdefault(pn, [0, None, None])
            a[0] += 1
            q = d["quantity"]
            if q is not None:
                a[1] = (a[1] or 0) + q
                if price is not None:
                    a[2] = (a[2] or decimal.Decimal(0)) + price * q
    return [(k, v[0], v[1], v[2]) for k, v in acc.items()]


def spend_by_customer(rows, products, customers):
    by_id = {}
    for p in products:
        by_id.setdefault(p["product_id"], []).append(p["price"])
    cust = {}
    for c in customers:
        cust[c["customer_id"]] = cust.get(c["customer_id"], 0) + 1
    acc = {}
    for r, d in decoded(rows):
        if d["action"] != "purchase" or d["customer_id"] not in cust:
            continue
        for price in by_id.get(product_number(d["product_id"]), []):
            for _ in range(cust[d["customer_id"]]):
                a = acc.setdefault(d["customer_id"], [0, None])
                a[0] += 1
                if d["quantity"] is not None and price is not None:
                    a[1] = (a[1] or decimal.Decimal(0)) + price * d["quantity"]
    return [(k, v[0], v[1]) for k, v in acc.items()]


def unique_viewers(rows, products, customers):
    pids = {p["product_id"] for p in products}
    cids = {c["customer_id"] for c in customers}
    seen = {d["customer_id"] for r, d in decoded(rows)
            if d["action"] == "view" and product_number(d["product_id"]) in pids
            and d["customer_id"] in cids}
    return [(len(seen),)]


def lateness(rows):
    bands = {}
    for m, ea, lid, ts, *_ in decode_rows(rows):
        if ts is None:
            continue
        s = math.floor((ea - ts).total_seconds())
        band = ("<0s" if s < 0 else "0-59s" if s < 60 else "1-59min" if s < 3600
                else "1-23h" if s < 86400 else ">=1d")
        n, mx = bands.get(band, (0, None))
        bands[band] = (n + 1, s if mx is None else max(mx, s))
    return [(b, n, mx) for b, (n, mx) in bands.items()]
