"""Event times: ``yyyy-MM-dd HH:mm:ss`` text without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ, or null when the text is not a valid time.

    Parsing is strict: impossible dates, ISO text with a ``T``, fractional
    seconds and surrounding spaces all give null. The result does not depend
    on the session time zone.
    """
    c = _col(c)
    fmt = F.lit(EVENT_TIME_FORMAT)
    return F.when(F.try_to_timestamp(c, fmt).isNotNull(),
                  F.to_timestamp_ntz(c, fmt))


def format_event_time(c: Column | str) -> Column:
    """TIMESTAMP_NTZ to ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(_col(c), EVENT_TIME_FORMAT)
