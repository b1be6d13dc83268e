"""Environment comparison: inventories, audit snapshot and text report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.functions.runs import run_id_for
from lakeaudit.operators.inventory import inventory_diff, inventory_report_lines
from lakeaudit.sources.catalog import environment
from lakeaudit.sources.sinks import AppendOnlyTable, write_text_report

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_time", T.TimestampType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
])


def environment_diff(lake_tables: DataFrame, labels: tuple[str, str] = ("preprod", "prod")) -> DataFrame:
    """Inventory diff of two environments of one table listing."""
    return inventory_diff(environment(lake_tables, labels[0]), environment(lake_tables, labels[1]), labels)


def stamp(diff: DataFrame, run_time: datetime) -> DataFrame:
    """Audit rows: the diff with one run time on every row."""
    return diff.select(F.lit(run_time).cast("timestamp").alias("run_time"), "dataset", "table_name", "status")


def append_environment_audit(audit: AppendOnlyTable, diff: DataFrame, run_time: datetime) -> None:
    """Append one stamped snapshot as a single, idempotent batch."""
    audit.append(stamp(diff, run_time), run_id_for(run_time))


def export_inventory_diff(diff: DataFrame, path: str,
                          labels: tuple[str, str] = ("preprod", "prod")) -> DataFrame:
    """Write the three-section text report of an inventory diff to ``path``
    (a new location) and return its numbered lines."""
    lines = inventory_report_lines(diff, labels)
    write_text_report(lines, path)
    return lines


def compare_environments(lake_tables: DataFrame, audit: AppendOnlyTable, report_path: str,
                         run_time: datetime, labels: tuple[str, str] = ("preprod", "prod")) -> DataFrame:
    """List both inventories, append the snapshot, write the text report.

    Returns the snapshot as written to the audit table.
    """
    diff = environment_diff(lake_tables, labels)
    append_environment_audit(audit, diff, run_time)
    written = audit.read(run_id_for(run_time))
    export_inventory_diff(written, report_path, labels)
    return written
