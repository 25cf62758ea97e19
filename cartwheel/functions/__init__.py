"""Column expressions (Column -> Column), all evaluated inside the JVM.

Each function returns a built-in Spark expression, so it runs inside
whole-stage code generation and works the same on batch and streaming frames.
"""

from cartwheel.functions.codes import (
    customer_code, product_code, product_number,
)
from cartwheel.functions.messages import decode_log, encode_log, json_string
from cartwheel.functions.numbers import (
    default_quantity, is_integer_text, is_numeric_text, is_plain_price,
    parse_price, truncate_to_int,
)
from cartwheel.functions.paths import path_parts
from cartwheel.functions.times import (
    EVENT_TIME_FORMAT, format_event_time, parse_event_time,
)

__all__ = [
    "EVENT_TIME_FORMAT", "customer_code",
    "decode_log", "default_quantity", "encode_log", "format_event_time",
    "is_integer_text", "is_numeric_text", "is_plain_price", "json_string",
    "parse_event_time", "parse_price", "path_parts", "product_code",
    "product_number", "truncate_to_int",
]
