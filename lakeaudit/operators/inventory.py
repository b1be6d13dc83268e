"""Environment inventory comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.operators.ordering import number_rows

IN_BOTH = "in both"

# Report headings and the order of the three sections of the text report.
SECTION_HEADINGS = ["✅ Tables in both:", "❌ Only in {left}:", "❌ Only in {right}:"]


def only_in(label: str) -> str:
    return f"only in {label}"


def inventory_diff(left: DataFrame, right: DataFrame,
                   labels: tuple[str, str] = ("preprod", "prod")) -> DataFrame:
    """Tag the union of two ``(dataset, table_name)`` inventories.

    Both set differences and the intersection come out of one full outer
    join of the distinct inputs: ``in both``, ``only in <left>`` and
    ``only in <right>``. Names compare exactly; only existence counts.
    """
    l = left.select("dataset", "table_name").distinct().withColumn("__l", F.lit(True))
    r = right.select("dataset", "table_name").distinct().withColumn("__r", F.lit(True))
    j = l.join(r, ["dataset", "table_name"], "full")
    status = (F.when(F.col("__l") & F.col("__r"), F.lit(IN_BOTH))
              .when(F.col("__l"), F.lit(only_in(labels[0])))
              .otherwise(F.lit(only_in(labels[1]))))
    return j.select("dataset", "table_name", status.alias("status"))


def inventory_diff_by_dataset(diff: DataFrame, labels: tuple[str, str] = ("preprod", "prod")) -> DataFrame:
    """Per dataset: tables in both, only left, only right, and their total."""
    def n(status: str):
        return F.count_if(F.col("status") == status)
    return diff.groupBy("dataset").agg(
        n(IN_BOTH).alias("in_both"),
        n(only_in(labels[0])).alias(f"only_{labels[0]}"),
        n(only_in(labels[1])).alias(f"only_{labels[1]}"),
        F.count(F.lit(1)).alias("total"))


def inventory_report_lines(diff: DataFrame, labels: tuple[str, str] = ("preprod", "prod")) -> DataFrame:
    """The text report as ``(line_no, line)`` rows.

    Three headed sections (in both, only left, only right) separated by an
    empty line; each lists ``dataset.table_name`` sorted by dataset, then
    table, by code points. Empty sections keep their heading. Line numbers
    come from a distributed range sort (see :func:`number_rows`).
    """
    statuses = [IN_BOTH, only_in(labels[0]), only_in(labels[1])]
    headings = [h.format(left=labels[0], right=labels[1]) for h in SECTION_HEADINGS]
    spark = diff.sparkSession
    heads = [(s, 0, h) for s, h in enumerate(headings)] + [(s, 2, "") for s in (0, 1)]
    head_df = spark.createDataFrame(heads, "section int, part int, line string").select(
        "section", "part", F.lit(None).cast("string").alias("dataset"),
        F.lit(None).cast("string").alias("table_name"), "line")
    section = F.when(F.col("status") == statuses[0], 0).when(F.col("status") == statuses[1], 1).otherwise(2)
    body = diff.select(section.alias("section"), F.lit(1).alias("part"), "dataset", "table_name",
                       F.concat_ws(".", "dataset", "table_name").alias("line"))
    lines = head_df.unionByName(body)
    # Spark orders strings by their UTF-8 bytes, which is code-point order.
    numbered = number_rows(lines, ["section", "part", "dataset", "table_name"], "line_no")
    return numbered.select("line_no", "line")
