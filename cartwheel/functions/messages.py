"""Web-log records as JSON text: queue message bodies and archive elements.

Decoding parses each body on its own into a VARIANT and checks the JSON type
of every field, so a quoted quantity, a text log_id, two concatenated objects
or a truncated body is caught instead of silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.times import format_event_time, parse_event_time

LOG_TEXT_FIELDS = ("timestamp", "customer_id", "product_id", "action")
# JSON key order of an encoded log record.
LOG_JSON_KEYS = ("log_id", "timestamp", "customer_id", "product_id", "action",
                 "quantity")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_type(v: Column, path: str) -> Column:
    """JSON type of a field of a VARIANT: BIGINT, STRING, VOID (json null),
    DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_integer(v: Column, path: str) -> Column:
    return json_type(v, path) == "BIGINT"


def _is_text_or_missing(v: Column, path: str) -> Column:
    t = json_type(v, path)
    return t.isNull() | t.isin("STRING", "VOID")


def whole_json(text: Column | str) -> Column:
    """The one JSON value that a text holds, as a VARIANT; null for anything else.

    The parser ignores what follows the first value. So the text is parsed as
    the first of two array elements: a second value or trailing junk then
    breaks the array or makes it longer."""
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(",0]")))
    elements = F.try_variant_get(pair, "$", "array<variant>")
    # Filtering a one-element array names the elements once, so they are parsed once.
    return F.get(F.get(F.filter(F.array(elements), lambda e: F.size(e) == 2), 0), 0)


def decode_log(body: Column | str) -> Column:
    """Decode one message body into a struct of the six log fields.

    The struct has ``valid`` plus ``log_id``, ``timestamp`` (text),
    ``event_ts``, ``customer_id``, ``product_id``, ``action`` and
    ``quantity``. A body is valid when it is a single JSON object whose
    log_id is an integer, whose quantity is an integer, null or absent and
    whose four text fields are strings, null or absent. Other keys are
    ignored. Fields of invalid bodies are null.
    """
    return decode_variant(whole_json(body))


def log_validity(v: Column) -> Column:
    """Whether a parsed body (VARIANT, null when not JSON) is a valid log
    record: an object with an integer log_id, an integer, null or absent
    quantity and string, null or absent text fields."""
    log_id = F.try_variant_get(v, "$.log_id", "bigint")
    quantity = F.try_variant_get(v, "$.quantity", "int")
    q_type = json_type(v, "$.quantity")
    valid = (
        F.coalesce(_is_integer(v, "$.log_id") & log_id.isNotNull(), F.lit(False))
        & (q_type.isNull() | (q_type == "VOID")
           | ((q_type == "BIGINT") & quantity.isNotNull()))
    )
    for name in LOG_TEXT_FIELDS:
        valid = valid & _is_text_or_missing(v, f"$.{name}")
    return F.coalesce(valid, F.lit(False))


def decode_variant(v: Column, valid: Column | None = None) -> Column:
    """``decode_log`` on a body already parsed into a VARIANT (null when the
    text was not JSON). Pass ``valid`` when ``log_validity`` has already been
    computed as a column, so it is not evaluated once per field."""
    if valid is None:
        valid = log_validity(v)
    timestamp = F.try_variant_get(v, "$.timestamp", "string")
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.try_variant_get(v, "$.log_id", "bigint")).alias("log_id"),
        F.when(valid, timestamp).alias("timestamp"),
        F.when(valid, parse_event_time(timestamp)).alias("event_ts"),
        F.when(valid, F.try_variant_get(v, "$.customer_id", "string")).alias("customer_id"),
        F.when(valid, F.try_variant_get(v, "$.product_id", "string")).alias("product_id"),
        F.when(valid, F.try_variant_get(v, "$.action", "string")).alias("action"),
        F.when(valid, F.try_variant_get(v, "$.quantity", "int")).alias("quantity"),
    )


# Characters that need no escaping in a JSON string: printable ASCII except
# the double quote and the backslash.
_PLAIN_ASCII = r'^[\x20-\x21\x23-\x5B\x5D-\x7E]*\z'
_SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r",
                  "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def _hex4(n: Column) -> Column:
    return F.concat(F.lit("\\u"), F.lpad(F.lower(F.hex(n)), 4, "0"))


def _escape_char(ch: Column) -> Column:
    """JSON escape of one character, ASCII-only output."""
    cp = F.ascii(ch)
    out = None
    for raw, esc in _SHORT_ESCAPES.items():
        cond = ch == F.lit(raw)
        out = F.when(cond, F.lit(esc)) if out is None else out.when(cond, F.lit(esc))
    offset = cp - 0x10000
    surrogates = F.concat(_hex4(F.lit(0xD800) + F.shiftright(offset, 10)),
                          _hex4(F.lit(0xDC00) + offset.bitwiseAND(F.lit(1023))))
    return (out.when((cp >= 0x20) & (cp < 0x7F), ch)
               .when(cp > 0xFFFF, surrogates)
               .otherwise(_hex4(cp)))


def json_string(c: Column | str) -> Column:
    """A text value as a JSON string literal with non-ASCII escaped as \\uXXXX;
    ``null`` for null."""
    c = _col(c)
    fast = F.concat(F.lit('"'), c, F.lit('"'))
    chars = F.regexp_extract_all(c, F.lit("(?s)."), 0)
    slow = F.concat(F.lit('"'), F.array_join(F.transform(chars, _escape_char), ""), F.lit('"'))
    return (F.when(c.isNull(), F.lit("null"))
             .when(c.rlike(_PLAIN_ASCII), fast)
             .otherwise(slow))


def _json_number(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def encode_log(log_id: Column | str, timestamp: Column | str,
               customer_id: Column | str, product_id: Column | str,
               action: Column | str, quantity: Column | str) -> Column:
    """One log record as JSON text, keys in fixed order, nulls kept as null.

    ``{"log_id": 7, "timestamp": "2023-08-02 10:00:01", ..., "quantity": null}``
    with ``", "`` and ``": "`` separators. A TIMESTAMP_NTZ timestamp is
    written as ``yyyy-MM-dd HH:mm:ss`` text.
    """
    values = [log_id, timestamp, customer_id, product_id, action, quantity]
    values = [_col(v) for v in values]
    parts = []
    for i, (key, value) in enumerate(zip(LOG_JSON_KEYS, values)):
        if key in ("log_id", "quantity"):
            rendered = _json_number(value)
        else:
            rendered = json_string(value)
        parts.append(F.lit(("{" if i == 0 else ", ") + f'"{key}": '))
        parts.append(rendered)
    parts.append(F.lit("}"))
    return F.concat(*parts)


_PLAIN_TEXT = r'(?:null|"[\x20-\x21\x23-\x5B\x5D-\x7E]*")'
_PLAIN_LOG = (r'^\{"log_id": (?:0|-?[1-9][0-9]{0,17}), '
              + "".join(f'"{name}": {_PLAIN_TEXT}, ' for name in LOG_TEXT_FIELDS)
              + r'"quantity": (?:null|0|-?[1-9][0-9]{0,8})\}\z')


def is_plain_log(body: Column | str) -> Column:
    """Whether a body is a valid log record exactly as ``encode_log`` writes it, without escapes.

    Most bodies are. One look tells that all fields have the right JSON types, which takes many
    times as long on a VARIANT."""
    return F.coalesce(_col(body).rlike(_PLAIN_LOG), F.lit(False))


def read_plain_log(body: Column | str) -> Column:
    """The fields of a body for which ``is_plain_log`` holds."""
    return F.from_json(_col(body), "log_id long, timestamp string, customer_id string, product_id string, "
                                   "action string, quantity int")


def encode_log_row(df_columns: dict[str, Column]) -> Column:
    """encode_log over a mapping of the six field names to columns; a
    TIMESTAMP_NTZ ``event_ts`` may stand in for ``timestamp``."""
    ts = df_columns.get("timestamp")
    if ts is None:
        ts = format_event_time(df_columns["event_ts"])
    return encode_log(df_columns["log_id"], ts, df_columns["customer_id"],
                      df_columns["product_id"], df_columns["action"],
                      df_columns["quantity"])
