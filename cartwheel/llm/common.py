"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import job_dir

#: Text that one step of a Python task works on at once; a longer text is a step of its own. Steps keep
#: some forty bytes for each byte of text.
SLICE_BYTES = 1 << 20

#: Makes Spark delete a job's shuffle files when it ends, not when the driver next collects garbage.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of tables to delete when the block of ``passing_tables`` around them ends.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete all tables that are ``stored`` within this block when it ends, but for lasting ones."""
    made: list[str] = []
    before = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(before)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, job: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The result has no lineage to recompute and survives the loss of any
    executor. So the shuffles behind it are not kept."""
    spark = df.sparkSession
    path = job_dir(spark, job)
    if not lasting and (passing := _PASSING.get()) is not None:
        passing.append(path)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(byte_lengths(batch.column(batch.schema.get_field_index(column))))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(int(np.searchsorted(sizes, done + limit, "right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls, and where each text starts
    (with the end of the last one)."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return every[at[0]:at[-1]], at.astype(np.int64) - int(at[0])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(text_bytes(texts)[1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats; many times as fast as ``np.unique`` on whole numbers."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
