"""Readers for flat files: JSON-array files, CSV in its several layouts,
Parquet, and dispatch on the file extension; routing of a folder of files
by name.

Declared schemas are preferred everywhere; inference is available where a
caller asks for it, at the cost of an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.functions import path_parts
from cartwheel.sinks.files import CSV_TEXT_OPTIONS, QUOTED_NULL, from_quoted_csv
from cartwheel.sources.landed import READABLE_EXTENSIONS, route_target


def scan_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Files each holding one (indented) JSON array: one row per element.

    A multi-line JSON file cannot be split, so parallelism comes from the
    number of files.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred column types, whatever the file suffix."""
    return (spark.read.options(**CSV_TEXT_OPTIONS).option("header", True)
            .option("inferSchema", True).csv(path))


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, every column read as text."""
    return spark.read.options(**CSV_TEXT_OPTIONS).option("header", True).csv(path)


def scan_csv_positional(spark: SparkSession, path: str, schema: StructType,
                        skip_header: bool = True, null_text: str = "") -> DataFrame:
    """CSV fields bound to ``schema`` by position; ``skip_header=False`` keeps
    the first line as data (headerless exports). Fields equal to ``null_text``
    are null: ``QUOTED_NULL`` in what ``export_quoted_csv`` wrote."""
    df = (spark.read.schema(schema).options(**CSV_TEXT_OPTIONS).option("nullValue", null_text)
          .option("header", skip_header).option("enforceSchema", True).csv(path))
    return from_quoted_csv(df) if null_text == QUOTED_NULL else df


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_by_extension(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read ``path`` as Parquet, a JSON array or CSV, chosen by how its last
    extension ends (case counts). Other extensions raise ``ValueError``."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    extension = name.rsplit(".", 1)[-1] if "." in name else ""
    if extension.endswith("parquet"):
        return scan_parquet(spark, path, schema)
    if extension.endswith("json"):
        if schema is None:
            return spark.read.option("multiLine", True).json(path)
        return scan_json_array(spark, path, schema)
    if extension.endswith("csv"):
        return scan_csv_positional(spark, path, schema) if schema is not None \
            else scan_csv_inferred(spark, path)
    raise ValueError(f"cannot read {path!r}: extension must end with one of {READABLE_EXTENSIONS}")


def route_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` with its name parts and the table it
    loads into (``product``, ``customer``, ``web_logs``; ``skipped`` for
    archived stream files, ``unrouted`` or ``unreadable`` otherwise).

    Only file metadata is read, never the contents.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "length", "modificationTime"))
    files = files.withColumns(path_parts("path"))
    return files.withColumn("target", route_target(F.col("extension"), F.col("stem")))


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and
    run ``query`` over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
