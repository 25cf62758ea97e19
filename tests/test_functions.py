"""Column functions on small hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cartwheel.functions import (
    decode_log, default_quantity, encode_log, format_event_time,
    json_string, parse_event_time, parse_price, path_parts, product_code,
    product_number, truncate_to_int,
)


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_product_number_default_width(spark):
    codes = ["PROD007", "PROD000", "PROD1001", "PROD7", "42", "", None, "PROD 12",
             " PROD045", "PROD045 ", "prod012", "PROD00012", "PRODXYZ"]
    assert col_values(spark, codes, product_number) == \
        [7, 0, 1, None, 42, None, None, 12, 45, 45, 12, 12, None]


def test_product_number_all_trailing_digits(spark):
    assert col_values(spark, ["PROD1001", "PROD7", "P-0045", "PROD", None],
                      lambda c: product_number(c, None)) == [1001, 7, 45, None, None]


def test_product_code(spark):
    assert col_values(spark, [7, 1234, 0, None], product_code, "int") == \
        ["PROD007", "PROD1234", "PROD000", None]


def test_truncate_and_default_quantity(spark):
    texts = ["3.0", "2.7", "-2.7", "0", "", "x", "three", "11.3", None]
    assert col_values(spark, texts, truncate_to_int) == [3, 2, -2, 0, None, None, None, 11, None]
    assert col_values(spark, texts, default_quantity) == [3, 2, -2, 0, 1, None, None, 11, 1]
    # ids above 2^53 stay exact
    assert col_values(spark, ["9007199254740993.0"], truncate_to_int) == [9007199254740993]


def test_parse_price(spark):
    prices = ["19.99", "5", "0.5", "N/A", "", "$19.99", "12,50", "free", "1.999", None]
    got = col_values(spark, prices, parse_price)
    assert [str(v) if v is not None else None for v in got] == \
        ["19.99", "5.00", "0.50", None, None, None, None, None, None, None]


def test_parse_event_time_is_strict(spark):
    texts = ["2023-08-02 10:00:01", "yesterday", "2023-02-30 10:00:00",
             "2023-08-02T10:00:01", "", None, "2023-08-02 10:00:01.5", " 2023-08-02 10:00:01"]
    got = col_values(spark, texts, parse_event_time)
    assert got[0] == dt.datetime(2023, 8, 2, 10, 0, 1)
    assert got[1:] == [None] * 7


def test_event_time_round_trip(spark):
    got = col_values(spark, ["2023-08-31 23:59:59"], lambda c: format_event_time(parse_event_time(c)))
    assert got == ["2023-08-31 23:59:59"]


def test_path_parts(spark):
    df = spark.createDataFrame([("input/web.2023.json",), ("incoming/web_logs_6",)], "k string")
    rows = df.select(*[v.alias(n) for n, v in path_parts("k").items()]).collect()
    assert tuple(rows[0]) == ("web.2023.json", "json", "web")
    assert tuple(rows[1]) == ("web_logs_6", None, "web_logs_6")


def test_json_string_matches_python_json(spark):
    values = ["abc", 'He said "hi"', "café", "a\\b", "tab\there", "emoji \U0001F600 x",
              "\x01ctl", "del\x7f", "", None]
    got = col_values(spark, values, json_string)
    assert got == ["null" if v is None else json.dumps(v) for v in values]


def test_encode_log_keeps_null_keys(spark):
    df = spark.createDataFrame([(7, "2023-08-02 10:00:01", "CUST1", "PROD001", "view", None)],
                               "log_id long, ts string, c string, p string, a string, q int")
    text = df.select(encode_log("log_id", "ts", "c", "p", "a", "q")).first()[0]
    assert text == ('{"log_id": 7, "timestamp": "2023-08-02 10:00:01", "customer_id": "CUST1", '
                    '"product_id": "PROD001", "action": "view", "quantity": null}')


def test_decode_log_validity(spark):
    # Message bodies made up for the test.
    bodies = [
        '{"log_id": 5, "timestamp": "2023-08-02 10:00:01", "action": "view", "quantity": null}',
        '{\n "log_id": 8,\n "quantity": 2\n}',
        '{"log_id": 9, "extra": [1, 2]}',
        '{"log_id": 5, "quantity": "3"}',
        '{"log_id": "x"}',
        '{"log_id": 4.0}',
        '{"log_id": 7, "quantity": 2.5}',
        '{"log_id": 7, "action": 5}',
        '{"a":1}{"b":2}',
        '{bad', '', 'ping', '[]', None,
    ]
    rows = col_values(spark, bodies, decode_log)
    assert [r["valid"] for r in rows] == [True, True, True] + [False] * 11
    assert rows[0]["event_ts"] == dt.datetime(2023, 8, 2, 10, 0, 1)
    assert rows[1]["quantity"] == 2 and rows[2]["log_id"] == 9
    assert all(r["log_id"] is None for r in rows[3:])
