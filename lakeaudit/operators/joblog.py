"""Analyses of the append-only job log of description syncs.

Log columns: ``job_run_id, timestamp, status, table_name, column_name,
column_metadata, target_dataset``. Retried inserts leave exact repeats and
late writes leave rows stamped hours after their run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.functions.runs import run_start_from_id
from lakeaudit.functions.text import blank_to_empty
from lakeaudit.operators.descriptions import READ_ONLY_TABLE_TYPES, table_states

LOG_COLUMNS = ["job_run_id", "timestamp", "status", "table_name", "column_name",
               "column_metadata", "target_dataset"]
STATUSES = ("updated", "skipped", "unmatched", "error")
COLUMN_GROUP = ["target_dataset", "table_name", "column_key"]


def dedup_log(log: DataFrame) -> DataFrame:
    """The log without exact repeats (all seven columns equal, NULL equal)."""
    return log.select(*LOG_COLUMNS).distinct()


def run_summary(log: DataFrame) -> DataFrame:
    """Per run over distinct rows: counts by status, total and time span."""
    rows = dedup_log(log)
    return rows.groupBy("job_run_id").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES],
        F.count(F.lit(1)).alias("total"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def _keyed(log: DataFrame) -> DataFrame:
    return log.withColumn("column_key", F.lower("column_name"))


def latest_status(log: DataFrame) -> DataFrame:
    """Per column (dataset, table, lower-cased name): its latest logged row.

    Latest is the greatest timestamp, ties broken by job_run_id, status,
    column_metadata, then column_name. A max over a struct is a partial
    aggregate, so a column logged very often costs no more than others.
    """
    order = F.struct("timestamp", "job_run_id", "status", "column_metadata", "column_name")
    latest = _keyed(log).groupBy(*COLUMN_GROUP).agg(F.max(order).alias("__l"))
    return latest.select(*COLUMN_GROUP, F.col("__l.status").alias("status"),
                         F.col("__l.column_metadata").alias("column_metadata"),
                         F.col("__l.job_run_id").alias("job_run_id"),
                         F.col("__l.timestamp").alias("last_ts"))


def flapping_columns(log: DataFrame, min_runs: int = 2, min_texts: int = 2) -> DataFrame:
    """Columns rewritten in several runs with different texts."""
    updates = _keyed(log).where(F.col("status") == "updated")
    agg = updates.groupBy(*COLUMN_GROUP).agg(
        F.count_distinct("job_run_id").alias("n_runs"),
        F.count_distinct("column_metadata").alias("n_texts"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return agg.where((F.col("n_runs") >= min_runs) & (F.col("n_texts") >= min_texts))


def run_starts(log: DataFrame) -> DataFrame:
    """Distinct runs with their start (read from the run id) and the next run.

    The table has one row per run, so its size follows the schedule (one
    run a day), not the log; ordering it in one window is cheap.
    """
    runs = log.select("job_run_id").distinct().withColumn("run_start", run_start_from_id("job_run_id"))
    w = Window.orderBy("run_start", "job_run_id")
    return (runs.withColumn("next_run_id", F.lead("job_run_id").over(w))
            .withColumn("next_start", F.lead("run_start").over(w)))


def late_rows(log: DataFrame) -> DataFrame:
    """Rows stamped at or after the start of the next run (repeats kept)."""
    runs = run_starts(log).where(F.col("next_run_id").isNotNull())
    j = log.join(runs.select("job_run_id", "next_run_id", "next_start"), "job_run_id")
    return j.where(F.col("timestamp") >= F.col("next_start")).select(
        "job_run_id", "timestamp", "status", "table_name", "column_name", "next_run_id")


def applied_description_check(log: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns whose current text differs from the text the log last wrote.

    ``columns`` is one environment's column catalog; log rows whose latest
    status is ``updated`` are matched on dataset, table and the column name
    ignoring case.
    """
    latest = latest_status(log).where(F.col("status") == "updated")
    cat = columns.select("dataset", "table_name", "column_name",
                         F.lower("column_name").alias("column_key"),
                         F.col("description").alias("current_description"))
    j = latest.join(cat, (latest.target_dataset == cat.dataset) & (latest.table_name == cat.table_name)
                    & (latest.column_key == cat.column_key), "inner")
    return j.where(blank_to_empty(cat.current_description) != latest.column_metadata).select(
        cat.dataset, cat.table_name, cat.column_name,
        latest.column_metadata.alias("logged_text"), cat.current_description, latest.last_ts)


def run_gaps(log: DataFrame) -> DataFrame:
    """UTC days between the first and the last logged run on which no run
    started, with the run before the gap.

    The calendar is generated from one row (the first and last day), so its
    size is the number of days covered, not the size of the log.
    """
    runs = log.select("job_run_id").distinct().withColumn(
        "day", F.to_date(run_start_from_id("job_run_id"))).where(F.col("day").isNotNull())
    span = runs.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    missing = days.join(runs.select("day").distinct(), "day", "left_anti")
    before = runs.groupBy("day").agg(F.max("job_run_id").alias("last_run_id"))
    w = Window.orderBy("day")
    marks = (missing.select("day", F.lit(None).cast("string").alias("last_run_id"))
             .unionByName(before))
    filled = marks.withColumn("previous_run_id", F.last("last_run_id", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)))
    return filled.join(missing, "day", "left_semi").select("day", "previous_run_id")


def description_history(log: DataFrame) -> DataFrame:
    """Every distinct text update of every column, in order, with the text it
    replaced (per the log), so flapping can be reviewed before the
    dictionary is changed.

    Columns group by (dataset, table, lower-cased name). The ordering window
    is partitioned by column, so a group holds one column's updates.
    """
    updates = (_keyed(log).where(F.col("status") == "updated")
               .select(*COLUMN_GROUP, "job_run_id", "timestamp", "column_metadata").distinct())
    w = Window.partitionBy(*COLUMN_GROUP).orderBy("timestamp", "job_run_id", "column_metadata")
    return updates.select(
        *COLUMN_GROUP, F.row_number().over(w).alias("change_no"), "job_run_id", "timestamp",
        F.col("column_metadata").alias("text"), F.lag("column_metadata").over(w).alias("previous_text"))


def rollback_plan(log: DataFrame, tables: DataFrame, columns: DataFrame, cutoff: datetime) -> DataFrame:
    """What it takes to undo every description update logged at or after ``cutoff``.

    One row for each catalog column with such an update: its current text, the
    text of its latest update before the cutoff, and ``status``: ``unmatched``
    (no earlier text is logged), ``skipped`` (the texts are equal once
    stripped), ``error`` (the table's columns cannot be written) or ``updated``.
    """
    late = F.col("timestamp") >= F.lit(cutoff)
    updates = _keyed(log).where(F.col("status") == "updated").groupBy(*COLUMN_GROUP).agg(
        F.max(late).alias("late"), F.max(F.when(~late, F.struct("timestamp", "job_run_id", "column_metadata"))).alias("earlier"))
    updates = updates.where("late").select(F.col("target_dataset").alias("dataset"), "table_name", "column_key",
                                           F.col("earlier.column_metadata").alias("restored_description"))
    current = columns.select("dataset", "table_name", "column_name", F.lower("column_name").alias("column_key"),
                             F.col("description").alias("current_description")).distinct()
    kinds = table_states(tables).select("dataset", "table_name", "table_type")
    restored = F.col("restored_description")
    status = (F.when(restored.isNull(), "unmatched")
              .when(blank_to_empty("current_description") == blank_to_empty(restored), "skipped")
              .when(F.col("table_type").isin(*READ_ONLY_TABLE_TYPES), "error").otherwise("updated"))
    return current.join(updates, ["dataset", "table_name", "column_key"]).join(kinds, ["dataset", "table_name"], "left").select(
        "dataset", "table_name", "column_name", "current_description", "restored_description", status.alias("status"))
