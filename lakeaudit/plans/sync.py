"""The description sync as one job, and its reruns.

Steps: read the dictionary, resolve entries against one environment's
catalog, detect changes, write the changed descriptions, log every entry
and summarise. The plan is materialised once (written to the run's work
folder) before anything is applied; the outcomes are the plan with failed
writes marked, so the catalog write, the job log and the summary all read
the same rows.

Descriptions are written in one of two ways:

* :class:`CatalogSnapshotWriter` - the catalog is a column-listing table;
  a sync writes a new snapshot with the changed descriptions merged in.
  Columns of read-only tables (views) cannot be written and fail.
* :class:`SessionCatalogWriter` - tables live in the session catalog and
  each changed column gets an ``ALTER TABLE ... ALTER COLUMN ... COMMENT``
  statement. Only the changed rows reach the driver, streamed; a failed
  statement marks that column ``error/write_failed`` and the run goes on.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.functions.runs import run_id_for
from lakeaudit.operators import descriptions as d
from lakeaudit.operators.joblog import rollback_plan
from lakeaudit.operators.records import expand_counts
from lakeaudit.sources.catalog import live_listings, quoted_name, session_column_listing
from lakeaudit.sources.sinks import AppendOnlyTable

JOB_LOG_SCHEMA = T.StructType([
    T.StructField("job_run_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("column_metadata", T.StringType()),
    T.StructField("target_dataset", T.StringType()),
])

OUTCOME_COLUMNS = ["dataset", "table_name", "column_name", "resolved_column", "description",
                   "status", "reason"]

CATALOG_COLUMNS = ["dataset", "table_name", "ordinal", "column_name", "data_type", "mode", "description"]


class CatalogSnapshotWriter:
    """Writes descriptions by producing a new snapshot of a column catalog
    at a new location (the previous snapshot is left as it is)."""

    def __init__(self, path: str):
        self.path = path

    def apply(self, plan_n: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
        outcomes = d.mark_write_failures(plan_n)
        merged = d.merge_descriptions(catalog, outcomes)
        merged.write.parquet(self.path)
        return outcomes, catalog.sparkSession.read.parquet(self.path)


class SessionCatalogWriter:
    """Writes descriptions into the tables of a live catalog, one statement per column."""

    def __init__(self, spark: SparkSession, catalog: str | None = None):
        self.spark, self.catalog = spark, catalog

    def apply(self, plan_n: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
        changes = plan_n.where(F.col("status") == "updated").select(
            "dataset", "table_name", "resolved_column", "description")
        failed = []
        for row in changes.toLocalIterator():
            try:
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(:t) ALTER COLUMN IDENTIFIER(:c) COMMENT :d",
                    args={"t": quoted_name(self.catalog, row.dataset, row.table_name), "c": quoted_name(row.resolved_column),
                          "d": row.description})
            except Exception:  # a failed write is reported on the column's row
                failed.append((row.dataset, row.table_name, row.resolved_column))
        fails = self.spark.createDataFrame(
            failed, "dataset string, table_name string, resolved_column string").withColumn("__failed", F.lit(True))
        marked = plan_n.join(fails, ["dataset", "table_name", "resolved_column"], "left")
        outcomes = d.mark_write_failures(marked, F.col("__failed")).drop("__failed")
        return outcomes, d.merge_descriptions(catalog, outcomes)


@dataclass
class SyncRun:
    """What one sync run produced."""

    run_id: str
    run_time: datetime
    outcomes_n: DataFrame  # distinct outcomes with multiplicity ``__n``
    catalog: DataFrame  # the catalog as the run left it

    @property
    def outcomes(self) -> DataFrame:
        """One row per dictionary entry, skipped and failed ones included."""
        return expand_counts(self.outcomes_n.select(*OUTCOME_COLUMNS, "__n"), "__n")

    def summary(self, by: tuple[str, ...] = ("dataset", "table_name")) -> DataFrame:
        return d.sync_summary(self.outcomes_n, by)

    def totals(self) -> DataFrame:
        t = d.sync_summary(self.outcomes_n, ())
        return t.select(F.lit(self.run_id).alias("run_id"), *d.STATUSES,
                        F.col("total").alias("total_columns"))

    def job_log_rows(self) -> DataFrame:
        return job_log_rows(self.outcomes, self.run_id, self.run_time)


def job_log_rows(outcomes: DataFrame, run_id: str, run_time: datetime) -> DataFrame:
    """One job-log row per outcome: the dictionary's spelling and stripped text."""
    return outcomes.select(
        F.lit(run_id).alias("job_run_id"), F.lit(run_time).cast("timestamp").alias("timestamp"),
        "status", "table_name", "column_name", F.col("description").alias("column_metadata"),
        F.col("dataset").alias("target_dataset"))


def sync_descriptions(spark: SparkSession, dictionary: DataFrame, tables: DataFrame,
                      catalog: DataFrame, writer, work_dir: str, run_time: datetime,
                      job_log: AppendOnlyTable | None = None) -> SyncRun:
    """Run one description sync.

    ``tables`` is the environment's table listing (``dataset, table_name,
    table_type, fetch_error``) and ``catalog`` its column catalog. The plan
    is written once under ``work_dir``; the writer applies it; the job log,
    if given, receives one row per entry in one batch named by the run id.
    """
    run_id = run_id_for(run_time)
    plan_n = d.plan_distinct(d.dictionary_entries(dictionary), tables, catalog)
    plan_path = f"{work_dir}/plan"
    plan_n.write.parquet(plan_path)
    outcomes_n, new_catalog = writer.apply(spark.read.parquet(plan_path), catalog)
    run = SyncRun(run_id, run_time, outcomes_n, new_catalog)
    if job_log is not None:
        append_job_log(job_log, run.outcomes, run_time)
    return run


def with_listed_names(dictionary: DataFrame, tables: DataFrame) -> DataFrame:
    """The dictionary with datasets and tables spelled as ``tables`` lists them.

    Live catalogs often fold names to lower case. Names that are not listed,
    or listed in several spellings, stay as they are.
    """
    listed = tables.groupBy(F.lower("dataset").alias("__d"), F.lower("table_name").alias("__t")).agg(
        F.min(F.struct("dataset", "table_name")).alias("__first"), F.max(F.struct("dataset", "table_name")).alias("__last"))
    listed = listed.where("__first = __last")
    found = dictionary.join(listed, (F.lower("target_dataset_name") == F.col("__d")) & (F.lower("table_name") == F.col("__t")), "left")
    return found.withColumns({
        "target_dataset_name": F.coalesce("__first.dataset", "target_dataset_name"),
        "table_name": F.coalesce("__first.table_name", "table_name")}).select(*dictionary.columns)


def sync_live_catalog(spark: SparkSession, dictionary: DataFrame, work_dir: str, run_time: datetime,
                      job_log: AppendOnlyTable | None = None, catalog: str | None = None) -> SyncRun:
    """Write the dictionary's descriptions into the tables of a live catalog.

    Entries of tables that cannot be read end as ``error/table_unreadable``.
    The outcomes and the job log spell tables as the catalog does.
    """
    tables, columns = live_listings(spark, catalog=catalog)
    return sync_descriptions(spark, with_listed_names(dictionary, tables), tables, columns,
                             SessionCatalogWriter(spark, catalog), work_dir, run_time, job_log)


def with_live_comments(run: SyncRun, catalog: str | None = None) -> DataFrame:
    """The outcomes of a live sync with ``live_comment``: what the column's comment is now.

    The comments are read back from the tables, so a write that did not take
    effect shows. Entries without a column, and columns without a comment,
    have NULL. The tables read are those that some entry found a column in.
    """
    spark = run.outcomes_n.sparkSession
    found = run.outcomes_n.where("resolved_column IS NOT NULL").select("dataset", "table_name").distinct()
    columns, _ = session_column_listing(spark, [tuple(r) for r in found.toLocalIterator()], catalog=catalog)
    live = columns.select("dataset", "table_name", F.col("column_name").alias("resolved_column"),
                          F.nullif("description", F.lit("")).alias("live_comment"))
    rows = run.outcomes_n.join(live, ["dataset", "table_name", "resolved_column"], "left")
    return expand_counts(rows.select(*OUTCOME_COLUMNS, "live_comment", "__n"), "__n")


def backfill_dictionary(dictionary: AppendOnlyTable, tables: DataFrame, columns: DataFrame, batch_id: str) -> DataFrame:
    """Append an entry for each described column that the dictionary does not cover.

    Returns the added rows. The next backfill finds them covered and adds
    nothing, and the next sync leaves their columns unchanged. Repeating a
    batch adds nothing twice.
    """
    dictionary.append(d.missing_entries(dictionary.read(), tables, columns), batch_id)
    return dictionary.read(batch_id)


def roll_back(log: AppendOnlyTable, logged: DataFrame, tables: DataFrame, catalog: DataFrame, cutoff: datetime,
              work_dir: str, run_time: datetime) -> DataFrame:
    """Undo all description updates that ``logged`` has since ``cutoff``; returns the plan with its outcomes.

    The restored texts are written into a new catalog snapshot (``catalog``
    below ``work_dir``) and logged in one batch. A second rollback to the same
    cutoff updates nothing.
    """
    rollback_plan(logged, tables, catalog, cutoff).write.parquet(f"{work_dir}/plan")
    plan = catalog.sparkSession.read.parquet(f"{work_dir}/plan")
    written = plan.where("status = 'updated'").select(
        "dataset", "table_name", "column_name", F.col("column_name").alias("resolved_column"),
        F.col("restored_description").alias("description"), "status")
    d.merge_descriptions(catalog, written).write.parquet(f"{work_dir}/catalog")
    append_job_log(log, written, run_time)
    return plan


def sync_until_stable(spark: SparkSession, dictionary: DataFrame, tables: DataFrame,
                      catalog: DataFrame, work_dir: str, run_time: datetime) -> list[SyncRun]:
    """Repeat the sync, each round on the catalog the last one left, until a
    round updates nothing. The round counts are read back as one small row."""
    runs = []
    current = catalog
    for i in itertools.count(1):
        run = sync_descriptions(spark, dictionary, tables, current,
                                CatalogSnapshotWriter(f"{work_dir}/round-{i}/catalog"),
                                f"{work_dir}/round-{i}", run_time)
        runs.append(run)
        updated = run.outcomes_n.where(F.col("status") == "updated").limit(1).count()
        if updated == 0:
            return runs
        current = run.catalog


def apply_descriptions(plan_n: DataFrame, catalog: DataFrame, writer) -> tuple[DataFrame, DataFrame]:
    """Write a materialised plan's changed descriptions with ``writer``.

    Returns the outcomes (failed writes marked ``error/write_failed``) and
    the catalog as it then stands.
    """
    return writer.apply(plan_n, catalog)


def append_job_log(log: AppendOnlyTable, outcomes: DataFrame, run_time: datetime) -> bool:
    """Append one job-log row per outcome as the run's single batch.

    The batch is named by the run id, so retrying the same run adds nothing
    twice. Returns whether rows were written.
    """
    run_id = run_id_for(run_time)
    return log.append(job_log_rows(outcomes, run_id, run_time), run_id)
