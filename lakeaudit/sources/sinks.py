"""Append-only tables, catalog tables and text reports.

An :class:`AppendOnlyTable` is a folder with a sub-folder for each batch,
and in that one for each attempt to write it. Spark adds the file
``_SUCCESS`` to an attempt last, once all its data files are in place. Only
attempts with that file are ever read, so a batch appears as a whole or not
at all, and a batch that has one is not written again. Nothing is deleted or
overwritten: writers of new outputs fail if the target exists.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _safe_batch_id(batch_id: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.+-]", "_", batch_id)


class AppendOnlyTable:
    """A Parquet table that only ever receives whole batches."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _published(self, batch: str = "*") -> dict[str, str]:
        """The complete attempt of each batch by name, the first one if there are several."""
        jvm = self.spark._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{batch}/*/_SUCCESS")
        system = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
        attempts: dict[str, str] = {}
        for status in system.globStatus(pattern) or []:
            attempt = status.getPath().getParent()
            name, path = attempt.getParent().getName(), attempt.toString()
            attempts[name] = min(path, attempts.get(name, path))
        return attempts

    def batches(self) -> list[str]:
        """The names of all complete batches, in order."""
        return sorted(self._published())

    def exists(self) -> bool:
        return bool(self._published())

    def committed(self, batch_id: str) -> bool:
        """Whether a complete attempt to write batch ``batch_id`` exists."""
        return bool(self._published(_safe_batch_id(batch_id)))

    def create_if_absent(self) -> None:
        """Create the table with no rows when it does not exist yet."""
        if not self.exists():
            self._write(self.spark.createDataFrame([], self.schema), "created")

    def append(self, rows: DataFrame, batch_id: str) -> bool:
        """Write ``rows`` as batch ``batch_id``, unless that batch is complete.

        Returns whether rows were written. Columns are matched by name and
        cast to the table's schema. What an interrupted attempt left behind
        stays unread, and this one gets a folder of its own.
        """
        if self.committed(batch_id):
            return False
        out = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        self._write(out, batch_id)
        return True

    def _write(self, rows: DataFrame, batch_id: str) -> None:
        attempt = f"{self.path}/{_safe_batch_id(batch_id)}/attempt-{uuid.uuid4().hex}"
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(attempt)

    def read(self, *batch_ids: str) -> DataFrame:
        """The rows of all complete batches, or of those named."""
        chosen = {_safe_batch_id(b) for b in batch_ids}
        paths = sorted(path for name, path in self._published().items() if not chosen or name in chosen)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths)


def append_to_catalog_table(rows: DataFrame, table: str) -> None:
    """Append to a session-catalog table by column name, creating it if absent."""
    database = table.rsplit(".", 1)[0] if "." in table else None
    if database:
        rows.sparkSession.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})
    rows.write.mode("append").saveAsTable(table)


def write_text_report(lines: DataFrame, path: str, order_col: str = "line_no",
                      text_col: str = "line") -> None:
    """Write the lines, in order, as one text file.

    One file needs one writing task, which also sorts the lines it gets.
    """
    lines.repartition(1).sortWithinPartitions(order_col).select(text_col).write.text(path)


def with_descriptions(df: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    """``df`` with column descriptions set, ready to be written.

    A field's other metadata is kept: the comment is merged into it, since
    ``withMetadata`` replaces a field's metadata as a whole.
    """
    out = df
    for field in df.schema.fields:
        if field.name in descriptions:
            out = out.withMetadata(field.name, {**field.metadata, "comment": descriptions[field.name]})
    return out
