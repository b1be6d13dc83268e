"""Continuous jobs over append-only tables.

Each job reads a table as a file stream and keeps its state in Spark's
state store (checkpointed under the job's checkpoint folder). After every
micro-batch the rows whose result changed are appended to a result table,
tagged with the batch id, as one idempotent batch; the current result is
the latest row of every key (:func:`read_latest`). Every few batches are
joined in a snapshot, and snapshots in larger ones, which readers use instead,
so reading doesn't slow down as batches add up. A stopped job restarts
from its checkpoint: committed batches are not read again, and a replayed
batch whose rows were already appended is not appended twice, so rows are
neither lost nor counted twice. No watermark is set, because late rows must still count; the state
therefore keeps every key, and the RocksDB state store is used so that it
can grow past memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeaudit.functions.equality import JSON_OPTIONS, row_signatures
from lakeaudit.operators.joblog import LOG_COLUMNS, STATUSES
from lakeaudit.sources.sinks import AppendOnlyTable

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")

# Bytes of files in a micro-batch: enough to keep a cluster busy, few enough for its memory.
BATCH_BYTES = 256 * 1024 * 1024


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                      files_per_trigger: int | None = None, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream table ``name`` of a lake root, oldest files first.

    The table is one Parquet file or a folder of them. Streams need a folder
    or a pattern, so the path is written as a pattern that only fits it.

    Each micro-batch takes files up to ``bytes_per_trigger``, at least one.
    Every batch has to store the state anew, so a table of many small files
    is not read one by one, unless ``files_per_trigger`` says so.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Start a stream with the RocksDB state store and a few state partitions per core.

    Each partition commits its state after every batch and reports to the
    driver, and no adaptive execution merges small ones. A stream keeps the
    settings it was started with; a restarted one has those of its checkpoint.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(8, 2 * spark.sparkContext.defaultParallelism))
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER, "spark.sql.shuffle.partitions": str(partitions)}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For every key, its row of the latest batch.

    The reduction is a max-by aggregation, so no key's history is gathered
    in one place.
    """
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"),
                                     F.max("batch_id").alias("batch_id"))
    return latest.select(*keys, *[F.col("__v")[c].alias(c) for c in values], "batch_id")


def _span(name: str) -> tuple[int, int]:
    """The last and the first batch that a batch or snapshot holds; a snapshot without a first one holds all up to its last."""
    kind, last, *first = name.split("-")
    return int(last), int(first[0]) if first else 0 if kind == "snapshot" else int(last)


def current_batches(table: AppendOnlyTable) -> list[str]:
    """The largest snapshots and the batches after them: all that readers need."""
    names: list[str] = []
    for name in sorted(table.batches(), key=lambda n: (-_span(n)[0], _span(n)[1])):
        if not names or _span(name)[0] < _span(names[-1])[1]:
            names.append(name)
    return names[::-1]


def run_to_table(result: DataFrame, keys: list[str], table_path: str, checkpoint: str,
                 name: str | None = None, every: str | None = None, snapshot_every: int = 20) -> StreamingQuery:
    """Run the aggregate by ``keys``, appending each batch's changed rows.

    The aggregate runs in update mode, so a batch emits only the keys it
    changed; they are appended to the table at ``table_path`` with a
    ``batch_id`` column. By default everything available is processed and
    the call returns when done; with ``every`` (such as ``"5 minutes"``)
    the query keeps running on that interval and is returned running.

    Every ``snapshot_every`` batches (2 at least) are joined in a snapshot that
    has the latest row of each of their keys, and as many snapshots in a larger
    one. So a row is written a few times only, however many batches there are.
    A replayed batch writes neither twice.
    """
    if snapshot_every < 2:
        raise ValueError("a snapshot joins at least 2 batches")
    spark = result.sparkSession
    schema = T.StructType(result.schema.fields + [T.StructField("batch_id", T.LongType())])
    table = AppendOnlyTable(spark, table_path, schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"batch-{batch_id:012d}")
        size = 1
        while (batch_id + 1) % (size * snapshot_every) == 0:
            size *= snapshot_every
        if size > 1:
            names = [n for n in current_batches(table) if _span(n)[0] > batch_id - size]
            first = min(_span(n)[1] for n in names)
            table.append(_latest(table.read(*names), keys), f"snapshot-{batch_id:012d}-{first:012d}")

    writer = result.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    with _state_settings(spark):
        q = writer.start()
    if not every:
        q.awaitTermination()
    return q


def read_latest(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The current result: for every key, the row of the latest batch.

    With no keys (a global aggregate) the result is the single latest row.
    """
    table = AppendOnlyTable(spark, table_path)
    return _latest(table.read(*current_batches(table)), keys).drop("batch_id")


def distinct_rows(rows: DataFrame, columns: list[str], kept: list[str]) -> DataFrame:
    """The ``kept`` columns of rows that differ in ``columns``: exact repeats are dropped, whenever they arrive.

    The deduplication state is keyed by a SHA-256 digest of the row's JSON
    text (NULL fields and microseconds kept), so it holds 32 bytes per
    distinct row instead of the row itself.
    """
    digest = F.sha2(F.to_json(F.struct(*columns), JSON_OPTIONS), 256)
    return rows.select(*kept, digest.alias("__digest")).dropDuplicates(["__digest"]).drop("__digest")


def run_summary_stream(log: DataFrame) -> DataFrame:
    """Per-run outcome counts over distinct log rows, however late they come."""
    rows = distinct_rows(log, LOG_COLUMNS, ["job_run_id", "status", "timestamp"])
    return rows.groupBy("job_run_id").agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES],
        F.count(F.lit(1)).alias("total"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def hourly_stream(log: DataFrame) -> DataFrame:
    """Distinct log rows counted per UTC hour of their timestamp and status."""
    rows = distinct_rows(log, LOG_COLUMNS, ["timestamp", "status"])
    hourly = rows.groupBy(F.window("timestamp", "1 hour").alias("w"), "status").agg(
        F.count(F.lit(1)).alias("n"))
    return hourly.select(F.col("w.start").alias("window_start"), "status", "n")


def latest_status_stream(audit: DataFrame) -> DataFrame:
    """Per audited table: its latest status, first and last run.

    Min and max are order-independent and ignore repeats, so the result
    does not depend on how the runs arrive.
    """
    agg = audit.groupBy("dataset", "table_name").agg(
        F.min("run_time").alias("first_run"),
        F.max(F.struct("run_time", "status")).alias("__last"))
    return agg.select("dataset", "table_name", F.col("__last.status").alias("status"),
                      "first_run", F.col("__last.run_time").alias("last_run"))


def record_versions(a: DataFrame, b: DataFrame, key: str, compare: str = "row") -> tuple[DataFrame, DataFrame]:
    """How often each side has each distinct row: ``(key, row, n)`` for A and for B.

    Either table may be a stream. ``row`` is a SHA-256 digest of the compared
    values, so a stream's state holds a count and a digest per distinct row,
    and a key with many rows is spread over many tasks.
    """
    sig = row_signatures(a, b, compare)
    if sig.always_differ:
        raise ValueError("a streamed record diff needs two tables with the same columns")

    def versions(rows: DataFrame, values: Column) -> DataFrame:
        digest = F.sha2(F.to_json(F.struct(values.alias("row")), JSON_OPTIONS), 256)
        return rows.select(F.col(key).alias("key"), digest.alias("row")).groupBy("key", "row").agg(F.count(F.lit(1)).alias("n"))

    return versions(a, sig.a), versions(b, sig.b)


def record_diff_of(versions_a: DataFrame, versions_b: DataFrame) -> DataFrame:
    """``(diff_type, n)`` from the current :func:`record_versions` of both sides.

    A row counts as found on one side only until its key arrives on the
    other. A NULL key never matches.
    """
    zero = F.lit(0).cast("bigint")
    versions = versions_a.select("key", "row", F.col("n").alias("n_a"), zero.alias("n_b")).union(
        versions_b.select("key", "row", zero, "n")).groupBy("key", "row").agg(F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"))
    n_a, n_b = F.col("n_a"), F.col("n_b")
    keys = versions.groupBy("key").agg(F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"),
                                       F.sum(n_a * n_b).alias("equal"))
    paired = F.col("key").isNotNull() & (n_a > 0) & (n_b > 0)
    totals = keys.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in {
        "only_in_a": F.when(~paired, n_a), "only_in_b": F.when(~paired, n_b),
        "mismatched": F.when(paired, n_a * n_b - F.col("equal"))}.items()])
    return totals.select(F.expr(
        "stack(3, 'only_in_a', only_in_a, 'only_in_b', only_in_b, 'mismatched', mismatched) AS (diff_type, n)"))
