"""Loading the description dictionary from CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeaudit.sources.sinks import AppendOnlyTable

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("target_dataset_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("column_metadata", T.StringType()),
])


# The CSV reader turns an unquoted empty field into this marker and a
# quoted empty field into "". A marker of NUL characters cannot be mistaken
# for a real description, so only unquoted empty fields become NULL.
_UNQUOTED_EMPTY = "\u0000\u0000"


def read_dictionary_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a headed, four-column dictionary CSV exactly as written.

    The schema is explicit and nothing is inferred. Quoted fields keep
    their newlines, tabs and surrounding white space; doubled quotes are an
    escaped quote; a quoted empty string stays empty while an unquoted
    empty field is NULL. One header row is skipped per file.
    """
    return (spark.read.schema(DICTIONARY_SCHEMA)
            .option("header", "true")
            .option("multiLine", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _UNQUOTED_EMPTY)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("encoding", "UTF-8")
            .option("mode", "FAILFAST")
            .csv(csv_path))


def load_dictionary(spark: SparkSession, csv_path: str, table: AppendOnlyTable,
                    batch_id: str) -> DataFrame:
    """Create the dictionary table if absent and append the CSV's rows."""
    table.append(read_dictionary_csv(spark, csv_path), batch_id)
    return table.read()
