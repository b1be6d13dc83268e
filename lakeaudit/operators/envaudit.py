"""Analyses of the append-only environment-comparison audit.

Audit columns: ``run_time, dataset, table_name, status`` with one
``run_time`` per run. Runs inserted twice leave every row repeated.
Per-table histories are at most one row per run, so windows partitioned by
table are bounded by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.operators.inventory import IN_BOTH, only_in

TABLE = ["dataset", "table_name"]
ABSENT = "absent"


def run_summary(audit: DataFrame, labels: tuple[str, str] = ("preprod", "prod")) -> DataFrame:
    """Per run: distinct tables by status, and whether any row was written twice."""
    rows = audit.groupBy("run_time", "dataset", "table_name", "status").agg(
        F.count(F.lit(1)).alias("__copies"))
    return rows.groupBy("run_time").agg(
        F.count_if(F.col("status") == IN_BOTH).alias("in_both"),
        F.count_if(F.col("status") == only_in(labels[0])).alias(f"only_{labels[0]}"),
        F.count_if(F.col("status") == only_in(labels[1])).alias(f"only_{labels[1]}"),
        F.max(F.col("__copies") > 1).alias("written_twice"))


def latest_snapshot(audit: DataFrame) -> DataFrame:
    """Distinct rows of the most recent run."""
    last = audit.agg(F.max("run_time").alias("run_time"))
    return audit.join(F.broadcast(last), "run_time").select(*TABLE, "status").distinct()


def states(audit: DataFrame) -> DataFrame:
    """One status per (table, run); two statuses at one run keep the greatest."""
    return audit.groupBy(*TABLE, "run_time").agg(F.max("status").alias("status"))


def run_index(audit: DataFrame) -> DataFrame:
    """Distinct runs numbered 1, 2, ... in time order, with the last number.

    The table has one row per run, so its size follows the audit schedule
    rather than the lake; numbering it in one ordered window is cheap.
    """
    runs = audit.select("run_time").distinct()
    numbered = runs.withColumn("run_no", F.row_number().over(Window.orderBy("run_time")))
    return numbered.withColumn("last_no", F.max("run_no").over(Window.partitionBy()))


def transitions(audit: DataFrame) -> DataFrame:
    """Every change of a table's status between consecutive runs.

    A run without a row for the table is ``absent``, as is the time before
    the first run. Only runs where a table has a row are stored; gaps are
    found from run numbers, so no table-by-run grid is built.
    """
    runs = run_index(audit)
    s = states(audit).join(runs, "run_time")
    w = Window.partitionBy(*TABLE).orderBy("run_no")
    h = (s.withColumn("prev_no", F.lag("run_no").over(w))
         .withColumn("prev_status", F.lag("status").over(w))
         .withColumn("next_no", F.lead("run_no").over(w)))
    run_no, prev_no, next_no = F.col("run_no"), F.col("prev_no"), F.col("next_no")

    def event(at, from_status, to_status):
        return F.struct(at.alias("at"), from_status.alias("from_status"), to_status.alias("to_status"))

    appears = F.when(prev_no.isNull() | (prev_no < run_no - 1),
                     event(run_no, F.lit(ABSENT), F.col("status")))
    changes = F.when((prev_no == run_no - 1) & (F.col("prev_status") != F.col("status")),
                     event(run_no, F.col("prev_status"), F.col("status")))
    leaves = F.when((run_no < F.col("last_no")) & (next_no.isNull() | (next_no > run_no + 1)),
                    event(run_no + 1, F.col("status"), F.lit(ABSENT)))
    ev = h.select(*TABLE, F.explode(F.array_compact(F.array(appears, changes, leaves))).alias("e"))
    at_time = runs.select(F.col("run_no").alias("at"), "run_time")
    return (ev.select(*TABLE, "e.*").join(at_time, "at")
            .select(*TABLE, "run_time", "from_status", "to_status"))


def time_to_promotion(audit: DataFrame, label: str = "preprod") -> DataFrame:
    """First preprod-only sighting and the first ``in both`` after it, per table.

    Tables seen in both at a run before that sighting never waited and are left out.
    """
    first = audit.where(F.col("status") == only_in(label)).groupBy(*TABLE).agg(
        F.min("run_time").alias("first_preprod"))
    both = audit.where(F.col("status") == IN_BOTH).select(*TABLE, "run_time").join(first, TABLE)
    promo = both.groupBy(*TABLE, "first_preprod").agg(
        F.min("run_time").alias("__first"), F.min(F.when(F.col("run_time") > F.col("first_preprod"), F.col("run_time"))).alias("promoted"))
    promo = promo.where("promoted IS NOT NULL AND __first >= first_preprod")
    days = (F.unix_micros("promoted") - F.unix_micros("first_preprod")) / 86_400_000_000
    return promo.select(*TABLE, "first_preprod", "promoted", days.alias("days"))


def stale_preprod(audit: DataFrame, min_days: float = 30.0, label: str = "preprod") -> DataFrame:
    """Tables shown only in preprod at the latest run, without a break, for long.

    A streak is a maximal range of consecutive runs with the preprod-only
    status (gaps-and-islands on run numbers); the one ending at the last
    run gives ``since``.
    """
    runs = run_index(audit)
    last = runs.agg(F.max("run_no").alias("__last"), F.max("run_time").alias("__last_time"))
    s = states(audit).where(F.col("status") == only_in(label)).join(runs.drop("last_no"), "run_time")
    w = Window.partitionBy(*TABLE).orderBy("run_no")
    island = s.withColumn("__island", F.col("run_no") - F.row_number().over(w))
    streaks = island.groupBy(*TABLE, "__island").agg(
        F.max("run_no").alias("__end"), F.min("run_time").alias("since"))
    cur = streaks.join(F.broadcast(last), F.col("__end") == F.col("__last"))
    days = (F.unix_micros("__last_time") - F.unix_micros("since")) / 86_400_000_000
    return cur.select(*TABLE, "since", days.alias("days")).where(F.col("days") >= min_days)


def written_while_absent(log: DataFrame, audit: DataFrame, label: str = "prod") -> DataFrame:
    """Job-log rows stamped while, by the audit, their table was not in environment ``label``.

    ``audit_run`` is the latest run at or before the log row's time, and
    ``seen`` how that run saw the table: only in the other environment (its
    status), or ``absent``. Rows from before the first run are left out, and so
    are those of tables that no run names.

    Runs are looked up by day: each run is listed under every day from its own
    to that of the next one, so a log row meets only the few runs of its day.
    """
    runs = audit.select("run_time").distinct().withColumn("next_run", F.lead("run_time").over(Window.orderBy("run_time")))
    last = log.agg(F.max("timestamp").alias("last_entry"))
    ends = F.greatest("run_time", F.coalesce("next_run", "last_entry"))
    by_day = runs.crossJoin(F.broadcast(last)).select(
        F.col("run_time").alias("audit_run"), "next_run",
        F.explode(F.sequence(F.to_date("run_time"), F.to_date(ends))).alias("day"))
    current = (F.col("timestamp") >= F.col("audit_run")) & (F.col("next_run").isNull() | (F.col("timestamp") < F.col("next_run")))
    placed = log.withColumn("day", F.to_date("timestamp")).join(by_day, "day").where(current)
    there = F.max(F.col("status").isin(IN_BOTH, only_in(label)))
    seen = audit.groupBy(*TABLE, F.col("run_time").alias("audit_run")).agg(there.alias("there"), F.max("status").alias("seen"))
    known = audit.select(F.col("dataset").alias("target_dataset"), "table_name").distinct()
    rows = placed.join(known, ["target_dataset", "table_name"], "left_semi").join(
        seen.withColumnRenamed("dataset", "target_dataset"), ["target_dataset", "table_name", "audit_run"], "left")
    return rows.where("there IS NULL OR NOT there").select(
        "job_run_id", "timestamp", "status", "target_dataset", "table_name", "column_name", "audit_run",
        F.coalesce("seen", F.lit(ABSENT)).alias("seen"))
