"""Column-description sync: from dictionary rows to a plan of changes.

The dictionary has no declared key and holds exact repeats, so entries are
first collapsed to distinct rows with a multiplicity ``__n`` (a map-side
partial aggregation). Every join and ranking then runs on distinct
entries, and the one-row-per-entry results are re-expanded at the end.

Statuses and reasons:

* ``unmatched``: ``table_not_found`` or ``column_not_found``
* ``error``: ``table_unreadable`` or ``write_failed``
* ``skipped``: ``unchanged`` or ``duplicate``
* ``updated``: ``changed``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.text import blank_to_empty, strip_ws
from lakeaudit.operators.records import expand_counts

STATUSES = ("updated", "skipped", "unmatched", "error")

# Table kinds whose column descriptions cannot be written.
READ_ONLY_TABLE_TYPES = ("VIEW", "MATERIALIZED_VIEW")

ENTRY_COLUMNS = ["dataset", "table_name", "column_name", "description"]
RESOLVED_COLUMNS = ENTRY_COLUMNS + ["resolved_column", "current_description", "reason"]
PLAN_COLUMNS = ENTRY_COLUMNS + ["resolved_column", "current_description", "status", "reason"]


def dictionary_entries(dictionary: DataFrame) -> DataFrame:
    """Usable entries: renamed columns, NULL descriptions dropped, text stripped.

    Names are kept as stored. An empty or blank text becomes ``""`` and is
    kept, because it clears a description. Repeats are kept.
    """
    return dictionary.where(F.col("column_metadata").isNotNull()).select(
        F.col("target_dataset_name").alias("dataset"), "table_name", "column_name",
        strip_ws("column_metadata").alias("description"))


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Entries collapsed to distinct rows with their multiplicity ``__n``."""
    return entries.groupBy(*ENTRY_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))


def table_states(tables: DataFrame) -> DataFrame:
    """One row per listed ``(dataset, table_name)`` of one environment.

    ``fetch_error`` is set when the table's schema cannot be read and
    ``table_type`` says whether its columns can be written.
    """
    return tables.groupBy("dataset", "table_name").agg(
        F.max("fetch_error").alias("fetch_error"), F.max("table_type").alias("table_type"))


def columns_by_lower_name(columns: DataFrame) -> DataFrame:
    """Catalog columns keyed by ``(dataset, table_name, lower(column_name))``.

    Should a table hold two names equal but for case, the later column
    (greatest ordinal) answers, as a case-folded name lookup would.
    """
    keyed = columns.select("dataset", "table_name", F.lower("column_name").alias("__lc"),
                           F.struct("ordinal", "column_name", "description").alias("__c"))
    picked = keyed.groupBy("dataset", "table_name", "__lc").agg(F.max("__c").alias("__c"))
    return picked.select("dataset", "table_name", "__lc",
                         F.col("__c.column_name").alias("resolved_column"),
                         F.col("__c.description").alias("current_description"))


def resolve_distinct(entries_n: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Resolve distinct entries; keeps ``__n`` and the table's ``table_type``."""
    t = table_states(tables).withColumn("__found", F.lit(True))
    with_table = entries_n.join(t, ["dataset", "table_name"], "left")
    cols = columns_by_lower_name(columns).withColumn("__col_found", F.lit(True))
    e = with_table.withColumn("__lc", F.lower("column_name"))
    joined = e.join(cols, ["dataset", "table_name", "__lc"], "left")
    reason = (F.when(F.col("__found").isNull(), "table_not_found")
              .when(F.col("fetch_error").isNotNull(), "table_unreadable")
              .when(F.col("__col_found").isNull(), "column_not_found"))
    usable = F.col("__found").isNotNull() & F.col("fetch_error").isNull()
    return joined.select(
        *ENTRY_COLUMNS,
        F.when(usable, F.col("resolved_column")).alias("resolved_column"),
        F.when(usable, F.col("current_description")).alias("current_description"),
        reason.alias("reason"), "table_type", "__n")


def resolve_dictionary(entries: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Find each entry's table and column (column name case ignored).

    ``tables`` is one environment's table listing and ``columns`` its
    column catalog. ``reason`` is NULL when the column was found, else
    ``table_not_found``, ``table_unreadable`` or ``column_not_found``.
    One row per entry.
    """
    resolved = resolve_distinct(distinct_entries(entries), tables, columns)
    return expand_counts(resolved.select(*RESOLVED_COLUMNS, "__n"), "__n")


def _plan_distinct(resolved_n: DataFrame) -> DataFrame:
    """Plan rows of distinct resolved entries, as (row, status, reason, count)."""
    target = ["dataset", "table_name", "resolved_column"]
    found = resolved_n.where(F.col("reason").isNull())
    winners = found.groupBy(*target).agg(
        F.max(F.struct("description", "column_name")).alias("__win"))
    ranked = resolved_n.join(winners, target, "left")
    is_winner = (F.col("reason").isNull()
                 & (F.col("description") == F.col("__win.description"))
                 & (F.col("column_name") == F.col("__win.column_name")))
    same = blank_to_empty("current_description") == F.col("description")
    first = F.struct(
        F.when(F.col("reason") == "table_unreadable", "error")
        .when(F.col("reason").isNotNull(), "unmatched")
        .when(~is_winner, "skipped")
        .when(same, "skipped").otherwise("updated").alias("status"),
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~is_winner, "duplicate")
        .when(same, "unchanged").otherwise("changed").alias("reason"),
        F.when(is_winner, F.lit(1)).otherwise(F.col("__n")).alias("n"))
    rest = F.struct(F.lit("skipped").alias("status"), F.lit("duplicate").alias("reason"),
                    (F.col("__n") - 1).alias("n"))
    outcomes = F.when(is_winner, F.array(first, rest)).otherwise(F.array(first))
    exploded = ranked.withColumn("__o", F.explode(outcomes)).where(F.col("__o.n") > 0)
    return exploded.select(
        *ENTRY_COLUMNS, "resolved_column", "current_description",
        F.col("__o.status").alias("status"), F.col("__o.reason").alias("reason"),
        "table_type", F.col("__o.n").alias("__n"))


def plan_distinct(entries: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """The sync plan with multiplicities ``__n`` and ``table_type`` kept."""
    return _plan_distinct(resolve_distinct(distinct_entries(entries), tables, columns))


def plan_description_sync(entries: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Label every entry before anything is written.

    Entries resolving to the same column compete: the greatest
    ``(description, column_name)`` by code points wins and the others are
    ``skipped/duplicate``, so conflicting entries cannot flip a column on
    every run. The winner is ``skipped/unchanged`` when the stripped
    current text (NULL as empty) equals its text, else ``updated/changed``.
    """
    return expand_counts(plan_distinct(entries, tables, columns).select(*PLAN_COLUMNS, "__n"), "__n")


def mark_write_failures(plan_n: DataFrame, failed: Column | None = None) -> DataFrame:
    """Outcomes of applying a plan: failed writes become ``error/write_failed``.

    By default writes fail on read-only table kinds (views).
    """
    if failed is None:
        failed = F.col("table_type").isin(*READ_ONLY_TABLE_TYPES)
    updated = F.col("status") == "updated"
    return (plan_n.withColumn("__fail", updated & F.coalesce(failed, F.lit(False)))
            .withColumn("status", F.when(F.col("__fail"), "error").otherwise(F.col("status")))
            .withColumn("reason", F.when(F.col("__fail"), "write_failed").otherwise(F.col("reason")))
            .drop("__fail"))


def merge_descriptions(catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The column catalog with every ``updated`` description written.

    At most one entry per column is updated, so the left join adds no rows;
    all other columns keep their description exactly. Applying the same
    outcomes twice gives the same catalog.
    """
    changes = outcomes.where(F.col("status") == "updated").select(
        "dataset", "table_name", F.col("resolved_column").alias("column_name"),
        F.col("description").alias("__new"), F.lit(True).alias("__changed"))
    merged = catalog.join(changes, ["dataset", "table_name", "column_name"], "left")
    return merged.withColumn(
        "description", F.when(F.col("__changed"), F.col("__new")).otherwise(F.col("description"))
    ).select(*catalog.columns)


def sync_summary(outcomes: DataFrame, by: tuple[str, ...] = ("dataset", "table_name")) -> DataFrame:
    """Counts per status (0 when none) and the total, per group of ``by``."""
    n = F.col("__n") if "__n" in outcomes.columns else F.lit(1)
    aggs = [F.coalesce(F.sum(F.when(F.col("status") == s, n)), F.lit(0)).cast("bigint").alias(s)
            for s in STATUSES]
    aggs.append(F.sum(n).cast("bigint").alias("total"))
    if by:
        return outcomes.groupBy(*by).agg(*aggs)
    return outcomes.agg(*aggs)


def dictionary_conflicts(resolved: DataFrame) -> DataFrame:
    """Resolved columns described in at least two different ways.

    ``n_entries`` counts all entries (repeats included), ``n_texts`` the
    distinct texts, and ``winner`` is the text the tie rule keeps.
    """
    n = F.col("__n") if "__n" in resolved.columns else F.lit(1)
    found = resolved.where(F.col("reason").isNull())
    return (found.groupBy("dataset", "table_name", "resolved_column").agg(
        F.sum(n).cast("bigint").alias("n_entries"),
        F.count_distinct("description").alias("n_texts"),
        F.max(F.struct("description", "column_name")).getField("description").alias("winner"))
        .where(F.col("n_texts") >= 2))


def dictionary_orphans(resolved: DataFrame) -> DataFrame:
    """Entries naming a table or column that does not exist, per spelling."""
    n = F.col("__n") if "__n" in resolved.columns else F.lit(1)
    orphans = resolved.where(F.col("reason").isin("table_not_found", "column_not_found"))
    return orphans.groupBy("dataset", "table_name", "column_name").agg(
        F.max("reason").alias("reason"), F.sum(n).cast("bigint").alias("n_entries"))


# The order in which dictionary rows are checked, and the problem each rule names.
QUARANTINE_RULES = [
    ("missing_dataset", "target_dataset_name"),
    ("missing_table", "table_name"),
    ("missing_column", "column_name"),
]


def dictionary_problems(dictionary: DataFrame) -> DataFrame:
    """Every dictionary row with ``problem``: the first rule it breaks, or NULL."""
    problem = None
    for name, col in QUARANTINE_RULES:
        blank = F.col(col).isNull() | (strip_ws(col) == "")
        problem = F.when(blank, name) if problem is None else problem.when(blank, name)
    problem = problem.when(F.col("column_metadata").isNull(), "missing_description")
    return dictionary.withColumn("problem", problem)


def inconsistent_descriptions(columns: DataFrame) -> DataFrame:
    """Column names carrying different descriptions across tables.

    Distinct columns with a non-blank stripped text, grouped by lower-cased
    name; groups with two or more texts are returned with the text most
    columns use (ties to the smallest text).
    """
    texts = columns.select("dataset", "table_name", F.lower("column_name").alias("column_key"),
                           strip_ws("description").alias("__t")).where(F.col("__t") != "")
    per_text = texts.groupBy("column_key", "__t").agg(F.count(F.lit(1)).alias("__uses"))
    top = per_text.groupBy("column_key").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.min(F.struct((-F.col("__uses")).alias("u"), F.col("__t").alias("t"))).getField("t").alias("top_text"))
    tables = texts.groupBy("column_key").agg(
        F.count_distinct("dataset", "table_name").alias("n_tables"))
    return (top.where(F.col("n_texts") >= 2).join(tables, "column_key")
            .select("column_key", "n_tables", "n_texts", "top_text"))


def description_drift(columns_a: DataFrame, columns_b: DataFrame) -> DataFrame:
    """Columns of both environments whose stripped descriptions differ."""
    a = columns_a.select("dataset", "table_name", "column_name", F.col("description").alias("desc_a"))
    b = columns_b.select("dataset", "table_name", "column_name", F.col("description").alias("desc_b"))
    j = a.join(b, ["dataset", "table_name", "column_name"], "inner")
    return j.where(blank_to_empty("desc_a") != blank_to_empty("desc_b"))


def undocumented_columns(catalog_after: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Columns still blank after the sync, and whether any entry names them.

    ``has_entry`` is true when a dictionary row, with or without a text,
    names the column's table exactly and its name ignoring case.
    """
    blank = catalog_after.where(blank_to_empty("description") == "")
    named = (dictionary.select(F.col("target_dataset_name").alias("dataset"), "table_name",
                               F.lower("column_name").alias("__lc")).distinct()
             .withColumn("has_entry", F.lit(True)))
    j = blank.withColumn("__lc", F.lower("column_name")).join(
        named, ["dataset", "table_name", "__lc"], "left")
    return j.select("dataset", "table_name", "column_name",
                    F.coalesce("has_entry", F.lit(False)).alias("has_entry"))


def description_coverage(catalog_before: DataFrame, catalog_after: DataFrame) -> DataFrame:
    """Per dataset: columns, documented before and after, and the share after."""
    def documented(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("dataset").agg(
            F.count(F.lit(1)).alias(f"__n_{name}"),
            F.count_if(blank_to_empty("description") != "").alias(name))
    before = documented(catalog_before, "documented_before")
    after = documented(catalog_after, "documented_after")
    j = before.join(after, "dataset")
    return j.select("dataset", F.col("__n_documented_before").alias("n_columns"),
                    "documented_before", "documented_after",
                    (F.col("documented_after") / F.col("__n_documented_before")).alias("share_after"))


def missing_entries(dictionary: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Dictionary rows for described columns that no usable dictionary row names.

    ``tables`` and ``columns`` list one environment. Columns of unreadable
    tables and columns without a text are left out. An entry names a column if
    dataset and table are equal and the column name is equal ignoring case;
    rows without a text (NULL) do not count, an empty text does. The new rows
    carry the column's own stripped description, so a sync changes nothing.
    """
    named = dictionary_entries(dictionary).select("dataset", "table_name", F.lower("column_name").alias("__lc")).distinct()
    readable = table_states(tables).where("fetch_error IS NULL").select("dataset", "table_name")
    described = columns.select("dataset", "table_name", "column_name", strip_ws("description").alias("column_metadata"),
                               F.lower("column_name").alias("__lc")).where("column_metadata <> ''").distinct()
    return (described.join(readable, ["dataset", "table_name"], "left_semi")
            .join(named, ["dataset", "table_name", "__lc"], "left_anti")
            .select(F.col("dataset").alias("target_dataset_name"), "table_name", "column_name", "column_metadata"))


def consolidated_dictionary(dictionary: DataFrame, tables: DataFrame, columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dictionary with one row per column, and the rows that this removes.

    A column that entries resolve to keeps the winning text under the
    catalog's spelling, so a sync leaves the same descriptions as before.
    Entries of unreadable tables cannot be resolved yet; one for each name
    (case ignored) stays as it is, the one that would win. Removed rows carry
    the ``reason`` and how many ``copies`` of them there were.
    """
    plan = plan_distinct(dictionary_entries(dictionary), tables, columns)
    names = [F.col("dataset").alias("target_dataset_name"), "table_name"]
    won = plan.where(F.col("reason").isin("changed", "unchanged")).select(
        *names, F.col("resolved_column").alias("column_name"), F.col("description").alias("column_metadata"))
    blocked = plan.where(F.col("reason") == "table_unreadable").withColumn("entry", F.struct("description", "column_name"))
    first = blocked.groupBy("dataset", "table_name", F.lower("column_name").alias("key")).agg(F.max("entry").alias("entry"))
    kept = won.union(first.select(*names, "entry.column_name", "entry.description"))

    winner = first.select(F.col("dataset").alias("d"), F.col("table_name").alias("t"), "entry")
    same = F.col("dataset").eqNullSafe(F.col("d")) & F.col("table_name").eqNullSafe(F.col("t")) & (blocked["entry"] == winner["entry"])
    spare = blocked.join(winner, same, "left").withColumn("__n", F.col("__n") - F.when(F.col("d").isNotNull(), 1).otherwise(0))
    text = [F.col("description").alias("column_metadata"), "reason", F.col("__n").alias("copies")]
    lost = plan.where(F.col("reason").isin("table_not_found", "column_not_found", "duplicate")).select(*names, "column_name", *text)
    unused = dictionary.where("column_metadata IS NULL").groupBy(*dictionary.columns).agg(F.count(F.lit(1)).alias("copies")).select(
        "target_dataset_name", "table_name", "column_name", "column_metadata", F.lit("missing_description"), "copies")
    repeats = spare.where("__n > 0").select(*names, "column_name", F.col("description"), F.lit("duplicate"), "__n")
    return kept, lost.union(repeats).union(unused)
