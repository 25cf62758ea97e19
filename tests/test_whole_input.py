"""Nothing is lost or invented at the edges: late files, joined JSON values,
long CSV lines, text that ends in a line break. All input is made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from cartwheel.functions.messages import json_string


def test_text_ending_in_a_line_break_is_escaped(spark):
    for text in ("view\n", "a\r\n", "plain", "\n"):
        row = spark.createDataFrame([(text,)], "t string").select(json_string("t")).first()
        assert json.loads(row[0]) == text
