"""Sinks and conversions: each file written is read back and compared with
its input relation."""

from __future__ import annotations

import glob
import os

import pytest
from oracle import diff, duck_rows, same_rows

from cartwheel.plans import activity_sql, exports
from cartwheel.schemas import CUSTOMERS
from cartwheel.sinks import one_file
from cartwheel.sinks.files import CSV_TEXT_OPTIONS, QUOTED_NULL, export_quoted_csv, read_csv, write_csv
from cartwheel.sources.tables import read_table


def test_activity_csv_round_trip(spark, odd, scratch):
    target = scratch + "/activity.csv"
    got = [tuple(r) for r in exports.export_activity_csv(spark, odd, target).collect()]
    cols, want = duck_rows(activity_sql.BUILD_ACTIVITY_TABLE_SQL, odd)
    assert same_rows(got, want), diff(got, want)
    parts = glob.glob(target + "/part-*")
    assert len(parts) == 1
    header = open(parts[0], encoding="utf-8").readline().strip()
    assert header == ",".join(cols)


def test_activity_csv_refuses_existing_target(spark, odd, scratch):
    target = scratch + "/activity.csv"
    exports.export_activity_csv(spark, odd, target)
    with pytest.raises(Exception):
        exports.export_activity_csv(spark, odd, target)
    assert exports.export_activity_csv(spark, odd, target, overwrite=True).count() > 0


def test_quoted_export_round_trip(spark, odd, scratch):
    target = scratch + "/customers"
    got = [tuple(r) for r in exports.export_customers_quoted_csv(spark, odd, target).collect()]
    want = [tuple(r) for r in read_table(spark, odd, "customers").collect()]
    assert same_rows(got, want), diff(got, want)
    line = open(glob.glob(target + "/part-*")[0], encoding="utf-8").readline()
    assert line.startswith('"CUST') and line.rstrip("\n").endswith('"')
    # overwriting is the default
    exports.export_customers_quoted_csv(spark, odd, target)


def test_quoted_export_with_header(spark, odd, scratch):
    target = scratch + "/products"
    got = exports.export_quoted_table(spark, odd, "products", target, header=True).count()
    assert got == read_table(spark, odd, "products").count()
    first = open(sorted(glob.glob(target + "/part-*"))[0], encoding="utf-8").readline()
    assert first.strip() == '"product_id","product_name","category","price"'


def test_customer_registry_conversion(spark, odd, scratch):
    got = [tuple(r) for r in exports.conform_customer_registry(spark, odd, scratch + "/c.csv").collect()]
    cols, want = duck_rows(exports.CONFORM_CUSTOMER_REGISTRY_SQL, odd)
    assert same_rows(got, want), diff(got, want)


def test_catalog_csv_to_parquet(spark, odd, scratch):
    source = scratch + "/product_data.csv"
    write_csv(read_table(spark, odd, "products"), source, single_file=True)
    df = exports.csv_to_parquet(spark, source, scratch + "/product_data.parquet")
    assert df.columns == ["product_id", "product_name", "category", "price"]
    stored = spark.read.parquet(scratch + "/product_data.parquet")
    assert stored.columns == df.columns
    want = [tuple(r) for r in read_table(spark, odd, "products").collect()]
    got = [tuple(r) for r in df.collect()]
    assert same_rows(got, want), diff(got, want)
    assert os.path.isdir(scratch + "/product_data.parquet")


def test_texts_survive_every_export(spark, scratch):
    texts = ["", None, "a\nb", "a\r\nb", " x ", '"q"', "a,b", "\\"]
    rows = [(f"CUST{k}", a, b, None, "") for k, (a, b) in enumerate(zip(texts, reversed(texts), strict=True))]
    df = spark.createDataFrame(rows, CUSTOMERS)
    write_csv(df, scratch + "/plain")
    export_quoted_csv(df, scratch + "/quoted")
    plain = read_csv(spark, scratch + "/plain", CUSTOMERS)
    quoted = read_csv(spark, scratch + "/quoted", CUSTOMERS, header=False, null_text=QUOTED_NULL)
    assert sorted(map(tuple, plain.collect())) == rows
    assert sorted(map(tuple, quoted.collect())) == rows


def test_one_file_is_read_back_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(one_file, "PIECE_ROWS", 2)
    texts = ["", None, "a\nb", "a\r\nb", " x ", '"q"', "a,b", "\\"]
    rows = [(f"CUST{k}", a, b, None, "") for k, (a, b) in enumerate(zip(texts, reversed(texts), strict=True))]
    target = scratch + "/one.csv"
    file, pieces = one_file.write_one_csv(spark.createDataFrame(rows, CUSTOMERS), target, "errorifexists", CSV_TEXT_OPTIONS)
    back = one_file.read_one_csv(spark, target, file, pieces, CUSTOMERS)
    assert back.rdd.getNumPartitions() == len(pieces) >= 4
    assert sorted(map(tuple, back.collect())) == rows
    assert sorted(map(tuple, read_csv(spark, target, CUSTOMERS).collect())) == rows
    assert glob.glob(target + "/part-*") == [file]


def test_exported_activity_is_read_back_by_many_tasks(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(one_file, "PIECE_ROWS", 1000)
    assert exports.export_activity_csv(spark, odd, scratch + "/activity.csv").rdd.getNumPartitions() > 1


def test_an_export_without_rows_has_a_header(spark, scratch):
    write_csv(spark.createDataFrame([], CUSTOMERS), scratch + "/none", single_file=True)
    assert open(glob.glob(scratch + "/none/part-*")[0]).read() == ",".join(CUSTOMERS.names) + "\n"
    file, pieces = one_file.write_one_csv(spark.createDataFrame([], CUSTOMERS), scratch + "/no", "errorifexists", CSV_TEXT_OPTIONS)
    assert one_file.read_one_csv(spark, scratch + "/no", file, pieces, CUSTOMERS).count() == 0
