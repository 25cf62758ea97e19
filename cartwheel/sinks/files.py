"""File writers.

Writers run in parallel, also those that produce a single file on request (see
``one_file``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartwheel.functions.times import EVENT_TIME_FORMAT
from cartwheel.sinks.one_file import write_one_csv

# Quoting with doubled inner quotes, no trimming of surrounding spaces (the
# writer trims by default), and event times as yyyy-MM-dd HH:mm:ss.
CSV_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": EVENT_TIME_FORMAT,
    "timestampFormat": EVENT_TIME_FORMAT,
}

#: How a null reads in exports that quote every field, nulls too.
QUOTED_NULL = "\\N"


def csv_field(v: Column) -> Column:
    """One CSV field: quoted, inner quotes doubled, when it holds a comma,
    quote or line break; null becomes an empty field."""
    v = F.coalesce(v.cast("string"), F.lit(""))
    needs = v.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')),
                                  F.lit('"'))).otherwise(v)


def csv_line_of_array(values: Column) -> Column:
    """One CSV line from an array of text values."""
    return F.array_join(F.transform(values, csv_field), ",")


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              mode: str = "errorifexists", header: bool = True) -> None:
    """CSV with a header. Fails if ``path`` exists unless ``mode`` says
    otherwise. Every text field is quoted when needed with doubled quotes, so
    commas, quotes and line breaks round-trip; a null is an empty field, an
    empty text a quoted one; times are written as ``yyyy-MM-dd HH:mm:ss``."""
    if single_file and header:
        write_one_csv(df, path, mode, CSV_TEXT_OPTIONS)
        return
    out = df.repartition(1) if single_file else df
    (out.write.mode(mode).options(**CSV_TEXT_OPTIONS)
     .option("header", header)
     .csv(path))


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` made to the text columns' values that start with a backslash."""
    texts = {f.name: F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, StringType)}
    return df.withColumns({k: F.when(v.startswith("\\"), change(v)).otherwise(v) for k, v in texts.items()})


def export_quoted_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Export comma-separated files with every field quoted, inner quotes
    doubled and nulls as ``QUOTED_NULL``, no header unless asked, overwriting
    ``path``; one file per partition, written in parallel. A text that starts
    with a backslash gets one more in front, so that none reads as a null."""
    df = _texts(df, lambda v: F.concat(F.lit("\\"), v))
    (df.write.mode("overwrite").options(**CSV_TEXT_OPTIONS)
     .option("header", header).option("quoteAll", True).option("nullValue", QUOTED_NULL)
     .csv(path))


def from_quoted_csv(df: DataFrame) -> DataFrame:
    """Take off the backslash that ``export_quoted_csv`` put before texts."""
    return _texts(df, lambda v: F.substring(v, 2, 2_147_483_647))


def read_csv(spark, path: str, schema, header: bool = True, null_text: str = "\0"):
    """Read CSV written by ``write_csv`` back with a declared schema, binding
    fields by position. Fields that hold nothing are null, as are those equal to
    ``null_text``: ``QUOTED_NULL`` in what ``export_quoted_csv`` wrote. Texts may
    have line breaks, so each file is read by one task. The header tells how
    lines end; without one, they end in a line feed."""
    line_end = {} if header else {"lineSep": "\n"}
    df = (spark.read.schema(schema).options(**CSV_TEXT_OPTIONS, **line_end)
          .option("header", header).option("mode", "PERMISSIVE")
          .option("multiLine", True).option("nullValue", null_text).csv(path))
    return from_quoted_csv(df) if null_text == QUOTED_NULL else df


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet with exactly the frame's columns (no index column)."""
    df.write.mode(mode).parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100,
                properties: dict[str, str] | None = None) -> int:
    """Append ``df`` to a database table over JDBC, committing in batches of
    ``batch_size`` rows per task, then return the table's row count.

    Columns are mapped by name. Values travel as bound parameters, so text
    with quotes or apostrophes is stored unchanged.
    """
    options = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").options(**options).jdbc(url, table)
    stored = df.sparkSession.read.options(**(properties or {})).jdbc(url, table)
    return stored.count()


def write_json_array(df: DataFrame, path: str, rows_per_file: int = 1000) -> None:
    """Write rows as JSON-array files of at most ``rows_per_file`` records,
    null values keeping their keys.

    Rows are cut into chunks inside their own partition (no global
    numbering), each chunk is gathered into one array, and each array is
    written as its own file.
    """
    cols = df.columns
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    chunked = df.select(F.spark_partition_id().alias("_part"), local.alias("_i"), *cols) \
        .withColumn("_chunk", F.floor(F.col("_i") / rows_per_file))
    arrays = (chunked.groupBy("_part", "_chunk")
              .agg(F.array_sort(F.collect_list(F.struct("_i", F.struct(*cols).alias("r"))))
                   .alias("_rows"))
              .select(F.to_json(F.transform("_rows", lambda x: x["r"]),
                                {"ignoreNullFields": "false"}).alias("value")))
    arrays.write.mode("errorifexists").option("maxRecordsPerFile", 1).text(path)


def convert_to_csv(spark, paths: list[str], out_dir: str, schema=None) -> dict[str, str]:
    """Rewrite each Parquet, JSON-array or CSV file as ``<out_dir>/<stem>.csv``
    with a header, the stem being the file name before its first dot.

    Two inputs with the same stem would overwrite each other, so that raises
    ``ValueError`` before anything is written. Returns input -> output.
    """
    from cartwheel.sources.files import scan_by_extension

    targets = {}
    for p in paths:
        stem = p.rstrip("/").rsplit("/", 1)[-1].split(".", 1)[0]
        target = f"{out_dir.rstrip('/')}/{stem}.csv"
        if target in targets.values():
            raise ValueError(f"{p!r} and another input both convert to {target!r}")
        targets[p] = target
    for p, target in targets.items():
        write_csv(scan_by_extension(spark, p, schema), target)
    return targets
