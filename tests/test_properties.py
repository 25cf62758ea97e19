"""Property tests: column functions against plain-Python readings of the same
rules on generated inputs, each batch evaluated in one Spark job."""

from __future__ import annotations

import csv
import io
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.functions import json_string, product_code, product_number

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

field = st.text(alphabet=st.sampled_from(list("ab ,\"'é1")), max_size=8)
record = st.lists(field, min_size=1, max_size=6)


def python_csv_line(values):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(values)
    return buf.getvalue()


code = st.one_of(
    st.from_regex(r"\A ?(PROD|prod|P-)?[0-9]{0,5} ?\Z", fullmatch=True),
    st.text(alphabet=st.sampled_from(list("PROD0123456789 x-+")), max_size=9),
)


def python_product_number(c):
    tail = c[-3:].strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", tail):
        return None
    return int(tail)


def python_wide_number(c):
    m = re.search(r"([0-9]+)$", c.strip(" "))
    if not m:
        return None
    n = int(m.group(1))
    return n if n < 2 ** 31 else None


@SETTINGS
@given(st.lists(code, min_size=1, max_size=60))
def test_product_numbers_match_python(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    rows = df.select(product_number("c"), product_number("c", None),
                     product_code(product_number("c"))).collect()
    for c, (n, wide, canonical) in zip(codes, rows):
        assert n == python_product_number(c)
        assert wide == python_wide_number(c)
        assert canonical == (None if n is None else f"PROD{n:03d}")


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=40))
def test_json_string_matches_json_dumps(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(json_string(F.col("s"))).collect()]
    assert got == ["null" if v is None else json.dumps(v) for v in values]
