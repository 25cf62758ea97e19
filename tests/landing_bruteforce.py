"""Brute-force Python versions of the landing jobs, built on the standard
csv and json modules, to check the Spark jobs against."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import json
import re

NUMERIC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
PRICE = re.compile(r"^[+-]?[0-9]+(\.[0-9]{1,2})?$")
TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def uploads(rows):
    seen, out = set(), []
    for r in rows:
        k = (r["file_key"], r["landed_at"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def parts(key):
    name = key.rsplit("/", 1)[-1]
    ext = name.rsplit(".", 1)[-1] if "." in name else None
    return name, ext, name.split(".", 1)[0]


def target(ext, stem):
    if ext is None or not any(ext.endswith(e) for e in ("parquet", "json", "csv")):
        return "unreadable"
    for prefix, t in (("stream", "skipped"), ("product", "product"),
                      ("customer", "customer"), ("web", "web_logs")):
        if stem.startswith(prefix):
            return t
    return "unrouted"


def lines(body):
    if body.startswith("﻿"):
        body = body[1:]
    out = []
    for line in re.split(r"\r?\n", body):
        if line.endswith("\r"):
            line = line[:-1]
        if line.strip(" ") != "":
            out.append(line)
    return out


def fields(line):
    return next(csv.reader([line]))


def json_elements(body):
    if body.startswith("﻿"):
        body = body[1:]
    try:
        v = json.loads(body, object_pairs_hook=_no_dupes)
    except ValueError:
        return None
    if not isinstance(v, list) or not all(isinstance(e, dict) for e in v):
        return None
    return v


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def trunc(s, bits):
    if s is None or not NUMERIC.match(s.strip(" ")):
        return None
    n = int(decimal.Decimal(s.strip(" ")))
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def parse_time(s):
    if s is None or not TIME.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def records(up):
    """(record_no, values-getter kind, raw) for one upload's data records."""
    name, ext, stem = parts(up["file_key"])
    if ext is not None and ext.endswith("csv"):
        ls = lines(up["body"])[1:]
        return [(i + 1, "csv", l) for i, l in enumerate(ls)]
    if ext is not None and ext.endswith("json"):
        els = json_elements(up["body"]) or []
        return [(i + 1, "json", e) for i, e in enumerate(els)]
    return []


def load(rows, want):
    """Accepted rows and rejects (reason per record) for one target."""
    accepted, rejected = [], []
    for up in uploads(rows):
        name, ext, stem = parts(up["file_key"])
        if target(ext, stem) != want:
            continue
        key = (up["file_key"], up["landed_at"])
        for no, kind, raw in records(up):
            if want == "web_logs":
                names = ("log_id", "timestamp", "customer_id", "product_id", "action", "quantity")
            elif want == "product":
                names = ("product_id", "product_name", "category", "price")
            else:
                names = ("customer_id", "first_name", "last_name", "email", "phone")
            if kind == "csv":
                f = fields(raw)
                too_few = len(f) < len(names)
                vals = {n: (f[i] if i < len(f) else None) for i, n in enumerate(names)}
            else:
                too_few = False
                vals = {n: text(raw.get(n)) for n in names}
            reason, row = None, None
            if too_few:
                reason = "too_few_fields"
            elif want == "web_logs":
                log_id = trunc(vals["log_id"], 64)
                q = vals["quantity"]
                qty = 1 if q is None or q.strip(" ") == "" else trunc(q, 32)
                ts = parse_time(vals["timestamp"])
                if log_id is None:
                    reason = "bad_id"
                elif qty is None:
                    reason = "bad_quantity"
                elif ts is None:
                    reason = "bad_time"
                else:
                    row = key + (log_id, ts, vals["customer_id"], vals["product_id"], vals["action"], qty)
            elif want == "product":
                pid = vals["product_id"]
                pid = int(pid.strip(" ")) if pid is not None and INTEGER.match(pid.strip(" ")) else None
                if pid is not None and not (-2 ** 31 <= pid < 2 ** 31):
                    pid = None
                price = vals["price"]
                if pid is None:
                    reason = "bad_id"
                elif price is None or not PRICE.match(price.strip(" ")):
                    reason = "bad_price"
                else:
                    row = key + (pid, vals["product_name"], vals["category"],
                                 decimal.Decimal(price.strip(" ")).quantize(decimal.Decimal("0.01")))
            else:
                row = key + tuple(vals[n] for n in names)
            if reason is None:
                accepted.append(row)
            else:
                rejected.append(key + (no, want, reason))
    return accepted, rejected


def route(rows):
    out = []
    for up in uploads(rows):
        name, ext, stem = parts(up["file_key"])
        out.append((up["file_key"], up["landed_at"], name, ext, stem, target(ext, stem)))
    return out


def warehouse_exports(rows):
    out = []
    for up in uploads(rows):
        if not up["file_key"].endswith(".csv000"):
            continue
        for line in lines(up["body"]):
            f = fields(line)
            g = (lambda i: f[i] if i < len(f) else None)
            lid = g(0)
            lid = int(lid.strip(" ")) if lid is not None and INTEGER.match(lid.strip(" ")) else None
            out.append((up["file_key"], up["landed_at"], lid, parse_time(g(1)), g(2), g(3), g(4),
                        trunc(g(5), 32)))
    return out


def archive_files(rows):
    out = []
    for up in uploads(rows):
        name = up["file_key"].rsplit("/", 1)[-1]
        if not (name.startswith("stream_data_collection") and name.endswith(".json")):
            continue
        for i, e in enumerate(json_elements(up["body"]) or []):
            def integral(v, bits):
                if isinstance(v, bool) or not isinstance(v, (int, float)):
                    return None
                if isinstance(v, float) and v != int(v):
                    return None
                n = int(v)
                return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None

            def s(v):
                return v if isinstance(v, str) else None
            out.append((up["file_key"], up["landed_at"], i + 1, integral(e.get("log_id"), 64),
                        parse_time(s(e.get("timestamp"))), s(e.get("customer_id")),
                        s(e.get("product_id")), s(e.get("action")), integral(e.get("quantity"), 32)))
    return out


def convert(rows):
    cands = []
    for up in uploads(rows):
        name, ext, stem = parts(up["file_key"])
        if ext is None:
            continue
        if ext.endswith("csv"):
            n = max(len(lines(up["body"])) - 1, 0)
        elif ext.endswith("json"):
            els = json_elements(up["body"])
            if els is None:
                continue
            n = len(els)
        else:
            continue
        cands.append((up["file_key"], up["landed_at"], stem + ".csv", n))
    keys_per_out, latest = {}, {}
    for fk, la, out, n in cands:
        keys_per_out.setdefault(out, set()).add(fk)
        latest[fk] = max(latest.get(fk, la), la)
    return [(fk, la, out, n, len(keys_per_out[out]) == 1 and la == latest[fk])
            for fk, la, out, n in cands]
