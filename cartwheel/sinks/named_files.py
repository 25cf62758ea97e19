"""Write text files under names that the rows give.

Spark's own writers name their files themselves. This data source lets each task write its files
under their final names: first as a hidden file, which is then moved into place. So nobody reads half
a file, the driver moves none, and a job that runs again replaces its files instead of adding to them.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


class _Writer(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        files, root = fs.FileSystem.from_uri(self.path)
        for name, rows in groupby(iterator, key=lambda row: row[0]):
            # A name can't lead out of the folder.
            parts = [x for x in name.split("/") if x not in ("", ".", "..")]
            folder = posixpath.join(root, *parts[:-1])
            files.create_dir(folder, recursive=True)
            hidden = posixpath.join(folder, f".{parts[-1]}.{uuid.uuid4().hex}")
            try:
                with files.open_output_stream(hidden) as out:
                    for row in rows:
                        out.write(row[1].encode() + b"\n")
                files.move(hidden, posixpath.join(folder, parts[-1]))
            except BaseException:
                files.delete_file(hidden)
                raise
        return WriterCommitMessage()


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_files"

    def schema(self) -> str:
        return "name string, line string"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _Writer(self.options["path"])


def write_named_files(lines: DataFrame, path: str, name: str, order: str, line: str = "line") -> None:
    """Write the ``line`` values of each ``name`` in their ``order`` to the file ``path/<name>``; a
    name may have folders. One task streams all lines of a file."""
    lines.sparkSession.dataSource.register(NamedFiles)
    (lines.repartition(name).sortWithinPartitions(name, order)
     .select(F.col(name).alias("name"), F.col(line).alias("line"))
     .write.format("named_files").mode("append").option("path", path).save())
