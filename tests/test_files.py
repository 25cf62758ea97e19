"""File sources and sinks: every writer's output is read back by the matching
reader and compared with the input relation."""

from __future__ import annotations

import glob
import json
import os
from decimal import Decimal as D

import pytest
from oracle import same_rows

from cartwheel.schemas import PRODUCTS, WEB_LOGS
from cartwheel.sinks.files import QUOTED_NULL, convert_to_csv, export_quoted_csv, write_csv, write_json_array
from cartwheel.sources import files

# Made-up catalog rows with awkward text.
PRODUCT_ROWS = [(1, 'Mug, "large"', "Home", D("19.99")), (2, " Spaced ", None, D("0.50")),
                (3, "O'Neil tee", "Clothing", None), (4, "Größe", "books", D("5.00"))]
LOG_ROWS = [(1, "2023-08-02 10:00:01", "CUST1", "PROD001", "view", None),
            (2, "2023-08-02 10:00:02", None, "PROD7", "purchase", 3)]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_round_trips(spark, scratch):
    df = spark.createDataFrame(PRODUCT_ROWS, PRODUCTS)
    write_csv(df, scratch + "/p.csv", single_file=True)
    assert same_rows(rows(files.scan_csv_positional(spark, scratch + "/p.csv", PRODUCTS)), PRODUCT_ROWS)
    text = rows(files.scan_csv_strings(spark, scratch + "/p.csv"))
    assert ("1", 'Mug, "large"', "Home", "19.99") in text
    inferred = files.scan_csv_inferred(spark, scratch + "/p.csv")
    assert dict(inferred.dtypes)["product_id"] == "int"


def test_headerless_quoted_export_reads_by_position(spark, scratch):
    # Made up for the test: texts that look like the exported null or start with backslashes.
    written = PRODUCT_ROWS + [(5, "\\N", "\\\\N", None), (6, "", "\\", D("1.00"))]
    export_quoted_csv(spark.createDataFrame(written, PRODUCTS), scratch + "/unload")
    back = files.scan_csv_positional(spark, scratch + "/unload", PRODUCTS, skip_header=False, null_text=QUOTED_NULL)
    assert same_rows(rows(back), written)


def test_json_array_round_trip_keeps_null_keys(spark, scratch):
    df = spark.createDataFrame(LOG_ROWS * 5, WEB_LOGS)
    write_json_array(df, scratch + "/arrays", rows_per_file=3)
    parts = [p for p in glob.glob(scratch + "/arrays/part-*")]
    arrays = [json.loads(open(p, encoding="utf-8").read()) for p in parts]
    assert all(isinstance(a, list) and len(a) <= 3 for a in arrays)
    assert sum(len(a) for a in arrays) == 10
    assert all("quantity" in e for a in arrays for e in a)
    back = files.scan_json_array(spark, scratch + "/arrays", WEB_LOGS)
    assert same_rows(rows(back), LOG_ROWS * 5)


def test_scan_by_extension(spark, scratch):
    df = spark.createDataFrame(PRODUCT_ROWS, PRODUCTS)
    df.write.parquet(scratch + "/p.parquet")
    write_csv(df, scratch + "/p2.csv")
    assert same_rows(rows(files.scan_by_extension(spark, scratch + "/p.parquet")), PRODUCT_ROWS)
    assert same_rows(rows(files.scan_by_extension(spark, scratch + "/p2.csv", PRODUCTS)), PRODUCT_ROWS)
    with pytest.raises(ValueError):
        files.scan_by_extension(spark, scratch + "/notes.txt")


def test_convert_to_csv_refuses_shared_stems(spark, scratch):
    df = spark.createDataFrame(PRODUCT_ROWS, PRODUCTS)
    df.write.parquet(scratch + "/web.1.parquet")
    df.write.parquet(scratch + "/web.2.parquet")
    with pytest.raises(ValueError):
        convert_to_csv(spark, [scratch + "/web.1.parquet", scratch + "/web.2.parquet"], scratch + "/out")
    out = convert_to_csv(spark, [scratch + "/web.1.parquet"], scratch + "/out")
    back = files.scan_csv_positional(spark, out[scratch + "/web.1.parquet"], PRODUCTS)
    assert same_rows(rows(back), PRODUCT_ROWS)


def test_route_files_reads_names_only(spark, scratch):
    folder = scratch + "/landing"
    os.makedirs(folder)
    for name in ["product_data.csv", "customer_data.csv", "web_logs.csv", "stream_x.csv",
                 "notes.csv", "web.2023.json", "data.csv000"]:
        open(os.path.join(folder, name), "w").write("x\n")
    got = {r["file_name"]: r["target"] for r in files.route_files(spark, folder).collect()}
    assert got == {"product_data.csv": "product", "customer_data.csv": "customer",
                   "web_logs.csv": "web_logs", "stream_x.csv": "skipped", "notes.csv": "unrouted",
                   "web.2023.json": "web_logs", "data.csv000": "unreadable"}


def test_sql_over_views(spark):
    df = spark.createDataFrame(PRODUCT_ROWS, PRODUCTS)
    out = files.sql_over_views(spark, "SELECT COUNT(*) FROM catalog WHERE price IS NOT NULL", catalog=df)
    assert out.first()[0] == 3
