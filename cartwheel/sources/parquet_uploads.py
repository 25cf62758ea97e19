"""Parquet files that landed as one binary value each, read as rows of text."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


log = logging.getLogger("cartwheel.sources")

_WIDTHS = {16: np.float16, 32: np.float32, 64: np.float64}


def _texts(column: pa.Array) -> list[str]:
    """Values as text; floating-point numbers in the shortest form that gives them back in their own width."""
    values = column.to_pylist()
    if pa.types.is_floating(column.type):
        number = _WIDTHS[column.type.bit_width]
        return ["" if x is None else np.format_float_positional(number(x), trim="0") for x in values]
    return ["" if x is None else str(x) for x in values]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int32(), pa.list_(pa.string())]

    def rows(key: str, first: int | None, fields: list) -> pa.RecordBatch:
        numbers = [None if first is None else first + k for k in range(len(fields))]
        values = ([key] * len(fields), numbers, fields)
        return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)],
                                          names=["file_key", "record_no", "fields"])

    for batch in batches:
        for key, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            try:
                # Damage may show only on the last page, so the file is read to its end first.
                table = pq.read_table(pa.BufferReader(content))
            except (pa.ArrowException, OSError) as error:
                log.warning("%s is not readable: %s", key, error)
                yield rows(key, None, [None])
                continue
            yield rows(key, 0, [table.column_names])
            done = 1
            for part in table.to_batches():
                yield rows(key, done, [list(x) for x in zip(*map(_texts, part.columns), strict=True)])
                done += part.num_rows


def parquet_upload_rows(uploads: DataFrame) -> DataFrame:
    """``(file_key, record_no, fields)`` of each upload's ``content``: its column
    names as record 0, then its records from 1 with all values as text. A file
    that can't be read gives one row without number and fields."""
    return uploads.select("file_key", "content").mapInArrow(
        _rows, "file_key string, record_no int, fields array<string>")
