"""Write and read one large CSV file with many tasks.

Spark's writer makes a file for each task. Here those files are copied next to each other into one,
each by a task of its own. Each begins with a new record, so they can be read back side by side too,
even if texts have line breaks."""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwheel.session import job_dir
from cartwheel.streaming.runner import folder_exists

#: Rows that a task copies or reads back at once.
PIECE_ROWS = 250_000


def _each(spark: SparkSession, pieces: list, work: Callable, schema: StructType | str) -> DataFrame:
    """The Arrow batches that ``work`` gives for each piece, one task a piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                yield from work(pieces[k])

    return spark.range(0, len(pieces), 1, max(len(pieces), 1)).mapInArrow(run, schema)


def write_one_csv(df: DataFrame, path: str, mode: str, options: dict[str, str]) -> tuple[str, list[tuple[int, int]]]:
    """Write ``df`` with a header as the only file of the folder ``path``; returns the file and the
    place and length of each piece in it.

    Tasks write at several places of a file at once, which needs a local or mounted file system.
    On others, one task copies all pieces."""
    spark = df.sparkSession
    if mode == "errorifexists" and folder_exists(spark, path):
        raise FileExistsError(path)
    staging = job_dir(spark, "csv-pieces")
    df.write.options(**options).option("maxRecordsPerFile", PIECE_ROWS).csv(staging)
    spark.createDataFrame([], df.schema).coalesce(1).write.mode(mode).options(**options).option("header", True).csv(path)

    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop)
    files, folder = fs.FileSystem.from_uri(hadoop.toString())
    staged, pieces_folder = fs.FileSystem.from_uri(staging)

    def parts(system: fs.FileSystem, where: str) -> list[fs.FileInfo]:
        found = system.get_file_info(fs.FileSelector(where))
        return sorted((x for x in found if x.base_name.startswith("part-")), key=lambda x: x.path)

    header = parts(files, folder)[0]
    with files.open_input_stream(header.path) as f:
        first = f.read()
    at, pieces = len(first), []
    for x in parts(staged, pieces_folder):
        if x.size:
            pieces.append((x.path, at, x.size))
            at += x.size
    hidden = posixpath.join(folder, f".{uuid.uuid4().hex}")
    if isinstance(files, fs.LocalFileSystem):
        with open(hidden, "wb") as f:
            f.write(first)

        def copy(piece: tuple[str, int, int]) -> Iterator[pa.RecordBatch]:
            with staged.open_input_stream(piece[0]) as source, open(hidden, "r+b") as out:
                out.seek(piece[1])
                shutil.copyfileobj(source, out, 1 << 20)
            yield from ()

        work = pieces
    else:
        def copy(every: list[tuple[str, int, int]]) -> Iterator[pa.RecordBatch]:
            with files.open_output_stream(hidden) as out:
                out.write(first)
                for name, _, _ in every:
                    with staged.open_input_stream(name) as source:
                        shutil.copyfileobj(source, out, 1 << 20)
            yield from ()

        work = [pieces]
    _each(spark, work, copy, "done long").count()
    # The header's file and the pieces were made above.
    whole = posixpath.join(folder, "part-00000.csv")
    files.delete_file(header.path)
    checksum = posixpath.join(folder, f".{header.base_name}.crc")
    if files.get_file_info(checksum).type == fs.FileType.File:
        files.delete_file(checksum)
    files.move(hidden, whole)
    staged.delete_dir(pieces_folder)
    return whole, [x[1:] for x in pieces]


def read_one_csv(spark: SparkSession, path: str, file: str, pieces: list[tuple[int, int]], schema: StructType,
                 time_format: str = "%Y-%m-%d %H:%M:%S") -> DataFrame:
    """Read back the pieces of the ``file`` that ``write_one_csv`` made in the folder ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop)
    files, _ = fs.FileSystem.from_uri(hadoop.toString())
    types = to_arrow_schema(schema)

    def read(piece: tuple[int, int]) -> Iterator[pa.RecordBatch]:
        with files.open_input_file(file) as f:
            f.seek(piece[0])
            data = f.read_buffer(piece[1])
        table = csv.read_csv(
            pa.BufferReader(data), csv.ReadOptions(use_threads=False, column_names=types.names, block_size=max(len(data), 1)),
            csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
            csv.ConvertOptions(column_types=types, null_values=[""], strings_can_be_null=True,
                               quoted_strings_can_be_null=False, timestamp_parsers=[time_format]))
        yield from table.to_batches(10_000)

    return _each(spark, pieces, read, schema)
