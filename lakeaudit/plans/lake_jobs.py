"""Jobs over one lake root, each a function of ``(spark, root)``.

The root holds the governance tables as Parquet (``<root>/<name>.parquet``):

* ``lake_tables`` / ``lake_columns`` - table and column listings of the
  ``preprod`` and ``prod`` environments,
* ``column_dictionary`` - the wanted descriptions,
* ``sync_log`` / ``env_audit`` - append-only logs of earlier runs,
* ``preprod_orders`` / ``prod_orders`` and ``preprod_customers`` /
  ``prod_customers`` - two drifted copies of two data tables,
* ``orders`` / ``lineitem`` - shared data tables used for self-checks.

Jobs that write (audit tables, reports, catalog snapshots, streaming
state) do so in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.functions.text import blank_to_empty
from lakeaudit.operators import descriptions as d
from lakeaudit.operators import changes, envaudit, inventory, joblog, profiling, records, rekeyed, schemas, uniqueness
from lakeaudit.operators.suggestions import suggest_descriptions
from lakeaudit.plans import compare, environments, lake_compare, sync
from lakeaudit.session import new_work_dir
from lakeaudit.sources import catalog as cat
from lakeaudit.sources.lake import Lake, read_table as _read_table
from lakeaudit.sources.sinks import AppendOnlyTable
from lakeaudit.streaming import jobs as st

PREPROD, PROD = "preprod", "prod"
LABELS = (PREPROD, PROD)

# The run time given to jobs that stamp or log a run.
RUN_TIME = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)

ORDERS_PAIR = ("preprod_orders", "prod_orders")
CUSTOMERS_PAIR = ("preprod_customers", "prod_customers")


def _lake(spark: SparkSession, root: str) -> Lake:
    return Lake(spark, root)


def _columns(lake: Lake, env: str) -> DataFrame:
    return cat.environment_columns(lake.lake_columns, env)


def _tables(lake: Lake, env: str) -> DataFrame:
    return cat.environment(lake.lake_tables, env)


# ---------------------------------------------------------------- catalog


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row of ``prod_orders``, read by name from the lake root."""
    return _read_table(spark, "prod_orders", lakes={PROD: root})


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(env, dataset, table_name)`` of both environments."""
    return cat.table_inventory(_lake(spark, root).lake_tables)


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per top-level column of every readable table."""
    return cat.column_catalog(_lake(spark, root).lake_columns)


def catalog_read_failures(spark: SparkSession, root: str) -> DataFrame:
    """Listed tables whose schema cannot be read, with the message."""
    return cat.catalog_read_failures(_lake(spark, root).lake_tables)


def data_table_column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Column-catalog rows from the stored schemas of the four data tables."""
    lake = _lake(spark, root)
    names = [*ORDERS_PAIR, *CUSTOMERS_PAIR]
    return cat.stored_column_catalog(spark, {n: lake.table(n) for n in names})


# ---------------------------------------------------------------- schemas


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Column differences of every table present in both environments."""
    lake = _lake(spark, root)
    return schemas.schema_diff(_columns(lake, PREPROD), _columns(lake, PROD))


def data_table_schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Stored-schema differences of the customers and orders copies."""
    lake = _lake(spark, root)
    parts = []
    for pair, (a, b) in (("customers", CUSTOMERS_PAIR), ("orders", ORDERS_PAIR)):
        diff = compare.stored_schema_diff(spark, lake.table(a), lake.table(b))
        parts.append(diff.select(F.lit(pair).alias("pair"), "column_name", "change", "type_a", "type_b"))
    return parts[0].unionByName(parts[1])


def detect_join_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ranked candidate join keys of every table pair across environments."""
    lake = _lake(spark, root)
    return schemas.detect_join_keys(_columns(lake, PREPROD), _columns(lake, PROD))


def type_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    """How often each definition change occurs across the lake."""
    return schemas.type_drift_summary(schema_diff(spark, root))


# ---------------------------------------------------------------- inventories


def inventory_diff(spark: SparkSession, root: str) -> DataFrame:
    """Tables only in preprod, only in prod and in both."""
    return environments.environment_diff(_lake(spark, root).lake_tables, LABELS)


def inventory_diff_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, table counts by environment status."""
    return inventory.inventory_diff_by_dataset(inventory_diff(spark, root), LABELS)


def environment_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Compare inventories, append the stamped snapshot to a new audit table
    and write the text report; returns the appended snapshot."""
    work = new_work_dir(spark, "environment_comparison")
    audit = AppendOnlyTable(spark, f"{work}/env_audit", environments.AUDIT_SCHEMA)
    return environments.compare_environments(_lake(spark, root).lake_tables, audit,
                                             f"{work}/report", RUN_TIME, LABELS)


def inventory_diff_export(spark: SparkSession, root: str) -> DataFrame:
    """The environment report written as one text file, read back as
    numbered lines."""
    work = new_work_dir(spark, "inventory_diff_export")
    return environments.export_inventory_diff(inventory_diff(spark, root), f"{work}/report", LABELS)


# ---------------------------------------------------------------- records


def _orders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lake = _lake(spark, root)
    return lake.table(ORDERS_PAIR[0]), lake.table(ORDERS_PAIR[1])


def record_diff(spark: SparkSession, root: str) -> DataFrame:
    """All record differences of the orders copies on ``order_key``."""
    a, b = _orders(spark, root)
    return records.record_diff(a, b, ["order_key"])


def records_only_in_a(spark: SparkSession, root: str) -> DataFrame:
    """Keys of preprod orders with no prod order of the same key."""
    a, b = _orders(spark, root)
    return records.records_only_in_a(a, b, ["order_key"])


def records_only_in_b(spark: SparkSession, root: str) -> DataFrame:
    """Keys of prod orders with no preprod order of the same key."""
    a, b = _orders(spark, root)
    return records.records_only_in_b(a, b, ["order_key"])


def records_mismatched(spark: SparkSession, root: str) -> DataFrame:
    """Keys of partnered preprod/prod order pairs whose rows differ."""
    a, b = _orders(spark, root)
    return records.records_mismatched(a, b, ["order_key"])


def record_diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each kind of record difference of the orders copies."""
    a, b = _orders(spark, root)
    return records.record_diff_counts(a, b, ["order_key"])


def sample_record_diff(spark: SparkSession, root: str) -> DataFrame:
    """Up to five smallest keys per kind of record difference."""
    a, b = _orders(spark, root)
    return records.sample_differences(a, b, ["order_key"], 5)


def record_diff_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """Record differences on ``(customer_key, order_key)``."""
    a, b = _orders(spark, root)
    return records.record_diff(a, b, ["customer_key", "order_key"])


def record_diff_common_columns(spark: SparkSession, root: str) -> DataFrame:
    """Customers compared on the columns both copies share with one type."""
    lake = _lake(spark, root)
    return records.record_diff(lake.table(CUSTOMERS_PAIR[0]), lake.table(CUSTOMERS_PAIR[1]),
                               ["customer_key"], compare="common")


def lineitem_self_comparison(spark: SparkSession, root: str) -> DataFrame:
    """``lineitem`` against itself on two non-unique keys, as counts."""
    li = _lake(spark, root).lineitem
    parts = []
    for keys in (["l_orderkey"], ["l_orderkey", "l_linenumber"]):
        parts.append(records.record_diff_counts(li, li, keys).select(
            F.lit(",".join(keys)).alias("key_columns"), "diff_type", "n"))
    return parts[0].unionByName(parts[1])


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact row counts of the compared tables."""
    lake = _lake(spark, root)
    names = [*ORDERS_PAIR, *CUSTOMERS_PAIR]
    return profiling.row_counts({n: lake.table(n) for n in names})


def table_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, schema differences and record differences of the orders copies."""
    a, b = _orders(spark, root)
    return compare.compare_tables(spark, a, b)


def customer_table_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The same report for the drifted customers copies, whole rows compared."""
    lake = _lake(spark, root)
    return compare.compare_tables(spark, lake.table(CUSTOMERS_PAIR[0]), lake.table(CUSTOMERS_PAIR[1]))


# ---------------------------------------------------------------- profiles


def key_uniqueness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness and pair counts of the candidate keys of the orders copies."""
    a, b = _orders(spark, root)
    return profiling.key_profile(a, b, "order_key").unionByName(profiling.key_profile(a, b, "customer_key"))


def mismatch_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Differing partnered pairs per column of the orders copies."""
    a, b = _orders(spark, root)
    return profiling.mismatch_by_column(a, b, "order_key")


def partition_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts and amount totals of the orders copies."""
    a, b = _orders(spark, root)
    return profiling.partition_reconciliation(a, b)


def customer_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose order count or total differs between the copies."""
    a, b = _orders(spark, root)
    return profiling.group_reconciliation(a, b, "customer_key")


def referential_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer is missing from the same environment."""
    lake = _lake(spark, root)
    parts = []
    for env in LABELS:
        o = profiling.orphans(lake.table(f"{env}_orders"), lake.table(f"{env}_customers"), "customer_key", ["order_key"])
        parts.append(o.select(F.lit(env).alias("env"), "order_key", "customer_key"))
    return parts[0].unionByName(parts[1])


RAW_TABLES = ("lake_tables", "lake_columns", "column_dictionary", "sync_log", "env_audit",
              *ORDERS_PAIR, *CUSTOMERS_PAIR)


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that exactly repeat another row, per raw table."""
    lake = _lake(spark, root)
    return profiling.duplicate_rows({n: lake.table(n) for n in RAW_TABLES})


def approx_key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values of every column of both orders copies."""
    a, b = _orders(spark, root)
    return profiling.approx_cardinality({"a": a, "b": b})


def amount_quantile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount quantiles per currency on each side."""
    a, b = _orders(spark, root)
    return profiling.amount_quantiles({"a": a, "b": b})


# ---------------------------------------------------------------- descriptions


def _sync_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    lake = _lake(spark, root)
    return lake.column_dictionary, _tables(lake, PROD), _columns(lake, PROD)


def dictionary_entries(spark: SparkSession, root: str) -> DataFrame:
    """Usable dictionary entries, stripped."""
    return d.dictionary_entries(_lake(spark, root).column_dictionary)


def resolve_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Each entry's prod table and column."""
    dic, tables, columns = _sync_inputs(spark, root)
    return d.resolve_dictionary(d.dictionary_entries(dic), tables, columns)


def plan_description_sync(spark: SparkSession, root: str) -> DataFrame:
    """Every entry labelled with its planned status and reason."""
    dic, tables, columns = _sync_inputs(spark, root)
    return d.plan_description_sync(d.dictionary_entries(dic), tables, columns)


def _run_sync(spark: SparkSession, root: str, job: str,
              job_log: AppendOnlyTable | None = None) -> sync.SyncRun:
    dic, tables, columns = _sync_inputs(spark, root)
    work = new_work_dir(spark, job)
    return sync.sync_descriptions(spark, dic, tables, columns,
                                  sync.CatalogSnapshotWriter(f"{work}/catalog"), work, RUN_TIME, job_log)


def _planned_sync(spark: SparkSession, root: str) -> sync.SyncRun:
    """What the sync would do and leave behind, without writing a catalog."""
    dic, tables, columns = _sync_inputs(spark, root)
    outcomes = d.mark_write_failures(d.plan_distinct(d.dictionary_entries(dic), tables, columns))
    return sync.SyncRun(sync.run_id_for(RUN_TIME), RUN_TIME, outcomes, d.merge_descriptions(columns, outcomes))


def description_sync(spark: SparkSession, root: str) -> DataFrame:
    """The whole prod sync: resolve, detect, write, log; one row per entry.

    The run's totals are stored beside its job log.
    """
    work = new_work_dir(spark, "description_sync_log")
    log = AppendOnlyTable(spark, f"{work}/sync_log", sync.JOB_LOG_SCHEMA)
    run = _run_sync(spark, root, "description_sync", log)
    run.totals().write.parquet(f"{work}/totals")
    return run.outcomes.select(*sync.OUTCOME_COLUMNS)


def description_sync_restart(spark: SparkSession, root: str) -> DataFrame:
    """A second full sync on the catalog the first one left."""
    dic, tables, columns = _sync_inputs(spark, root)
    work = new_work_dir(spark, "description_sync_restart")
    log = AppendOnlyTable(spark, f"{work}/sync_log", sync.JOB_LOG_SCHEMA)
    first = sync.sync_descriptions(spark, dic, tables, columns,
                                   sync.CatalogSnapshotWriter(f"{work}/first/catalog"),
                                   f"{work}/first", RUN_TIME, log)
    second = sync.sync_descriptions(spark, dic, tables, first.catalog,
                                    sync.CatalogSnapshotWriter(f"{work}/second/catalog"),
                                    f"{work}/second", RUN_TIME + timedelta(hours=1), log)
    return second.outcomes.select(*sync.OUTCOME_COLUMNS)


def description_catalog_merge(spark: SparkSession, root: str) -> DataFrame:
    """The prod column catalog after the sync's changes are written."""
    return _run_sync(spark, root, "description_catalog_merge").catalog.select(*sync.CATALOG_COLUMNS)


def description_sync_convergence(spark: SparkSession, root: str) -> DataFrame:
    """Sync rounds until one updates nothing; counts per round."""
    dic, tables, columns = _sync_inputs(spark, root)
    work = new_work_dir(spark, "description_sync_convergence")
    runs = sync.sync_until_stable(spark, dic, tables, columns, work, RUN_TIME)
    parts = [run.totals().select(F.lit(i).cast("int").alias("round"), *d.STATUSES,
                                 F.col("total_columns").alias("total"))
             for i, run in enumerate(runs, start=1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    """Status counts per dictionary table of the current sync."""
    return _planned_sync(spark, root).summary()


def sync_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run totals of the current sync."""
    return _planned_sync(spark, root).totals()


def dictionary_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Columns the dictionary describes in more than one way."""
    dic, tables, columns = _sync_inputs(spark, root)
    resolved = d.resolve_distinct(d.distinct_entries(d.dictionary_entries(dic)), tables, columns)
    return d.dictionary_conflicts(resolved)


def dictionary_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Entries naming a missing table or column."""
    dic, tables, columns = _sync_inputs(spark, root)
    resolved = d.resolve_distinct(d.distinct_entries(d.dictionary_entries(dic)), tables, columns)
    return d.dictionary_orphans(resolved)


def dictionary_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary rows that cannot drive a sync, with the rule each breaks.

    They are written to a side table and read back; valid rows are written
    unchanged beside it.
    """
    work = new_work_dir(spark, "dictionary_quarantine")
    checked = d.dictionary_problems(_lake(spark, root).column_dictionary)
    checked.where(F.col("problem").isNull()).drop("problem").write.parquet(f"{work}/valid")
    checked.where(F.col("problem").isNotNull()).write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def undocumented_columns(spark: SparkSession, root: str) -> DataFrame:
    """Prod columns still blank after the sync."""
    dic = _lake(spark, root).column_dictionary
    run = _planned_sync(spark, root)
    return d.undocumented_columns(run.catalog, dic)


def description_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, documented columns before and after the sync."""
    dic, tables, columns = _sync_inputs(spark, root)
    run = _planned_sync(spark, root)
    return d.description_coverage(columns, run.catalog)


def inconsistent_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Column names described differently across prod tables."""
    return d.inconsistent_descriptions(_columns(_lake(spark, root), PROD))


def description_drift_between_envs(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose descriptions differ between preprod and prod."""
    lake = _lake(spark, root)
    drift = d.description_drift(_columns(lake, PREPROD), _columns(lake, PROD))
    return drift.select("dataset", "table_name", "column_name",
                        F.col("desc_a").alias("desc_preprod"), F.col("desc_b").alias("desc_prod"))


# ---------------------------------------------------------------- job log


def job_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The job log without exact repeats."""
    return joblog.dedup_log(_lake(spark, root).sync_log)


def job_log_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sync run: outcome counts and the span of action times."""
    return joblog.run_summary(_lake(spark, root).sync_log)


def job_log_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per logged column: its latest logged outcome and text."""
    return joblog.latest_status(_lake(spark, root).sync_log)


def job_log_flapping_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns rewritten in several runs with different texts."""
    return joblog.flapping_columns(_lake(spark, root).sync_log)


def job_log_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log rows stamped at or after the start of the next run."""
    return joblog.late_rows(_lake(spark, root).sync_log)


def applied_description_check(spark: SparkSession, root: str) -> DataFrame:
    """Prod columns edited outside the sync since it last wrote them."""
    lake = _lake(spark, root)
    return joblog.applied_description_check(lake.sync_log, _columns(lake, PROD))


# ---------------------------------------------------------------- environment audit


def env_audit_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per audit run: tables by status, and whether it was written twice."""
    return envaudit.run_summary(_lake(spark, root).env_audit, LABELS)


def env_audit_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The environment comparison as the latest audit run left it."""
    return envaudit.latest_snapshot(_lake(spark, root).env_audit)


def env_audit_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a table's environment status between runs."""
    return envaudit.transitions(_lake(spark, root).env_audit)


def env_audit_time_to_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Days each table waited in preprod before it reached prod."""
    return envaudit.time_to_promotion(_lake(spark, root).env_audit, PREPROD)


def env_audit_stale_preprod(spark: SparkSession, root: str) -> DataFrame:
    """Tables shown only in preprod for 30 days or more, up to the latest run."""
    return envaudit.stale_preprod(_lake(spark, root).env_audit, 30.0, PREPROD)


# ---------------------------------------------------------------- streaming


def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = _lake(spark, root).table(name).schema
    return st.read_table_stream(spark, root, name, schema)


def job_log_stream_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-run outcome counts maintained as the job log streams in."""
    work = new_work_dir(spark, "job_log_stream_run_summary")
    st.run_to_table(st.run_summary_stream(_stream_of(spark, root, "sync_log")), ["job_run_id"],
                    f"{work}/table", f"{work}/checkpoint")
    return st.read_latest(spark, f"{work}/table", ["job_run_id"])


def job_log_stream_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly outcome counts of the job log, computed as a stream."""
    work = new_work_dir(spark, "job_log_stream_hourly")
    st.run_to_table(st.hourly_stream(_stream_of(spark, root, "sync_log")), ["window_start", "status"],
                    f"{work}/table", f"{work}/checkpoint")
    return st.read_latest(spark, f"{work}/table", ["window_start", "status"])


def env_audit_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each audited table's latest status, kept as audit runs stream in."""
    work = new_work_dir(spark, "env_audit_stream_latest")
    st.run_to_table(st.latest_status_stream(_stream_of(spark, root, "env_audit")), ["dataset", "table_name"],
                    f"{work}/table", f"{work}/checkpoint")
    return st.read_latest(spark, f"{work}/table", ["dataset", "table_name"])


def record_diff_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The orders record diff kept current while rows of ``prod_orders`` stream in.

    ``preprod_orders`` is read once; only the stream's rows have state.
    """
    work = new_work_dir(spark, "record_diff_incremental")
    a, b = st.record_versions(_lake(spark, root).preprod_orders, _stream_of(spark, root, "prod_orders"), "order_key")
    a.write.parquet(f"{work}/static")
    st.run_to_table(b, ["key", "row"], f"{work}/table", f"{work}/checkpoint")
    return st.record_diff_of(spark.read.parquet(f"{work}/static"), st.read_latest(spark, f"{work}/table", ["key", "row"]))


# ---------------------------------------------------------------- open-ended jobs


def description_suggestion(spark: SparkSession, root: str) -> DataFrame:
    """Suggested texts for prod columns that stay undocumented after the sync.

    The sync's outcome is computed without writing anything; evidence is
    every documented catalog column and the dictionary's texts (typed by
    the prod column they name, when it exists).
    """
    lake = _lake(spark, root)
    dic, tables, columns = _sync_inputs(spark, root)
    outcomes = d.mark_write_failures(d.plan_distinct(d.dictionary_entries(dic), tables, columns))
    after = d.merge_descriptions(columns, outcomes)
    targets = after.where(blank_to_empty("description") == "").select(
        "dataset", "table_name", "column_name", "data_type")
    types = columns.select("dataset", "table_name", F.lower("column_name").alias("__lc"),
                           "data_type").dropDuplicates(["dataset", "table_name", "__lc"])
    texts = (d.dictionary_entries(dic).withColumn("__lc", F.lower("column_name"))
             .join(types, ["dataset", "table_name", "__lc"], "left")
             .select("column_name", "data_type", F.col("description").alias("text")))
    return suggest_descriptions(targets, cat.column_catalog(lake.lake_columns), texts, target_env=PROD)


def lake_wide_record_diff(spark: SparkSession, root: str) -> DataFrame:
    """Record differences of every table listed in both environments, each on its default key."""
    lake = _lake(spark, root)
    listed = lake_compare.listed_pairs(_tables(lake, PREPROD), _tables(lake, PROD),
                                       _columns(lake, PREPROD), _columns(lake, PROD))
    return lake_compare.compare_stored_rows(lake.lake_rows, listed, PREPROD, PROD)


def column_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Prod column names stored under more than one data type."""
    return schemas.type_conflicts(_columns(_lake(spark, root), PROD))


def table_drift_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per table in both environments: how far preprod and prod have drifted."""
    lake = _lake(spark, root)
    return schemas.drift_scorecard(_columns(lake, PREPROD), _columns(lake, PROD))


def sync_run_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the daily description sync left no run in the job log."""
    return joblog.run_gaps(_lake(spark, root).sync_log)


def description_history(spark: SparkSession, root: str) -> DataFrame:
    """Every logged description update of every column, with the text it replaced."""
    return joblog.description_history(_lake(spark, root).sync_log)


# ---------------------------------------------------------------- deployments and drift


def deployment_validation(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per listed table: do preprod and prod hold the same table, columns and rows?"""
    lake = _lake(spark, root)
    return lake_compare.deployment_verdicts(lake.lake_tables, _columns(lake, PREPROD), _columns(lake, PROD),
                                            lake.lake_rows, *LABELS)


def renamed_table_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One-sided tables of preprod and prod that share stored rows."""
    return lake_compare.renamed_tables(inventory_diff(spark, root), _lake(spark, root).lake_rows, *LABELS)


def renamed_columns(spark: SparkSession, root: str) -> DataFrame:
    """One-sided columns of each table that share values across the environments."""
    return lake_compare.renamed_columns(schema_diff(spark, root), _lake(spark, root).lake_rows, *LABELS)


def key_candidate_profile_lake(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness and pair counts of every table pair's default key."""
    keys = detect_join_keys(spark, root).where("key_rank = 1").select(
        "dataset", "table_name", F.col("column_name").alias("key_column"))
    return lake_compare.stored_key_profile(_lake(spark, root).lake_rows, keys, *LABELS)


def preprod_orders_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The rows inserted into and deleted from a refreshed copy of ``preprod_orders``.

    The copy is written, and checked to equal ``prod_orders``.
    """
    return changes.refresh_copy(*_orders(spark, root), new_work_dir(spark, "preprod_orders_refresh"))


def rekeyed_records(spark: SparkSession, root: str) -> DataFrame:
    """One-sided orders of either copy that are the same order under another key."""
    pairs = rekeyed.rekeyed_records(*_orders(spark, root), "order_key")
    return pairs.select("order_key_a", "order_key_b", "customer_key", "updated_at", "changed_column")


def composite_key_discovery(spark: SparkSession, root: str) -> DataFrame:
    """The smallest column sets that identify the rows of ``lineitem``."""
    return uniqueness.smallest_keys(_lake(spark, root).lineitem)


def sync_while_absent(spark: SparkSession, root: str) -> DataFrame:
    """Job-log rows written while their table was not in prod."""
    lake = _lake(spark, root)
    return envaudit.written_while_absent(lake.sync_log, lake.env_audit, PROD)


ROLLBACK_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def description_rollback(spark: SparkSession, root: str) -> DataFrame:
    """Every description update since the cutoff undone, in a new catalog snapshot, and logged."""
    lake, work = _lake(spark, root), new_work_dir(spark, "description_rollback")
    log = AppendOnlyTable(spark, f"{work}/sync_log", sync.JOB_LOG_SCHEMA)
    return sync.roll_back(log, lake.sync_log, _tables(lake, PROD), _columns(lake, PROD), ROLLBACK_CUTOFF, work, RUN_TIME)


def dictionary_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary rewritten with one row per prod column; removed rows go to a table beside it."""
    work = new_work_dir(spark, "dictionary_consolidation")
    kept, removed = d.consolidated_dictionary(*_sync_inputs(spark, root))
    kept.write.parquet(f"{work}/column_dictionary")
    removed.write.parquet(f"{work}/removed")
    return spark.read.parquet(f"{work}/column_dictionary")


def promotion_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored preprod rows that prod's schema would reject, by table, column and problem."""
    lake = _lake(spark, root)
    return lake_compare.rejected_values(lake.lake_rows, _columns(lake, PROD), PREPROD)
