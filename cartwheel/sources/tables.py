"""Warehouse tables stored as Parquet under one folder, ``<folder>/<table>.parquet``.

Tables are read with their declared schemas; Parquet lets Catalyst push
filters into the scan and read only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.schemas import TABLE_SCHEMAS


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, warehouse: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(table_path(warehouse, name))


def read_stream_table(spark: SparkSession, warehouse: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a warehouse table as a file stream.

    The table may be a folder that keeps receiving files or a single file;
    either way new files are picked up once, tracked by the checkpoint.
    """
    path = table_path(warehouse, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A stream source needs a folder: watch the parent, filtered to the file.
        return reader.option("pathGlobFilter", f"{name}.parquet") \
            .parquet(warehouse.rstrip("/"))
    return reader.parquet(path)


def read_stream_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what another stream stores under ``path``, one folder for each of
    its micro-batches, as a stream.

    If one of them runs again, its files are replaced by others with the same
    rows, which are then read twice; whoever reads them must tell repeats.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return (spark.readStream.schema(schema).option("recursiveFileLookup", True)
            .option("ignoreMissingFiles", True).parquet(path))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole database table over JDBC.

    With ``partition_column`` (a numeric column) and its bounds the read is
    split into ``num_partitions`` range queries that run in parallel instead
    of one connection pulling every row.
    """
    if partition_column is None:
        return spark.read.options(**(properties or {})).jdbc(url, table)
    return spark.read.options(**(properties or {})).jdbc(
        url, table, column=partition_column, lowerBound=lower_bound,
        upperBound=upper_bound, numPartitions=num_partitions)
