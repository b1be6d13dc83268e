"""Reference SQL (DuckDB dialect) for the lake-root jobs.

Each constant states, in plain SQL over the lake's tables registered as
views under their own names, what the job of the same name returns. The
queries are written for clarity, not speed (some build full grids or
enumerate pairs); the test suite runs them on small lakes and compares.
"""

from lakeaudit.functions.text import STRIP_CHARACTERS

# The white-space set of ``strip_ws`` as a DuckDB string expression.
_WS = " || ".join(f"chr({ord(c)})" for c in STRIP_CHARACTERS)


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


TABLE_INVENTORY = "SELECT DISTINCT env, dataset, table_name FROM lake_tables"

COLUMN_CATALOG = """
SELECT DISTINCT env, dataset, table_name, ordinal, column_name, data_type, mode, description
FROM lake_columns"""

CATALOG_READ_FAILURES = """
SELECT env, dataset, table_name, min(fetch_error) AS message
FROM lake_tables WHERE fetch_error IS NOT NULL GROUP BY env, dataset, table_name"""

_SCHEMA_DIFF_BODY = """
c AS (SELECT DISTINCT env, dataset, table_name, column_name, data_type, mode FROM lake_columns),
t AS (SELECT dataset, table_name FROM c WHERE env = 'preprod'
      INTERSECT SELECT dataset, table_name FROM c WHERE env = 'prod'),
a AS (SELECT c.* FROM c JOIN t USING (dataset, table_name) WHERE env = 'preprod'),
b AS (SELECT c.* FROM c JOIN t USING (dataset, table_name) WHERE env = 'prod'),
sd AS (
  SELECT coalesce(a.dataset, b.dataset) AS dataset, coalesce(a.table_name, b.table_name) AS table_name,
         coalesce(a.column_name, b.column_name) AS column_name,
         CASE WHEN b.column_name IS NULL THEN 'only_in_a'
              WHEN a.column_name IS NULL THEN 'only_in_b'
              ELSE 'different_definitions' END AS change,
         a.data_type AS type_a, a.mode AS mode_a, b.data_type AS type_b, b.mode AS mode_b
  FROM a FULL JOIN b ON a.dataset = b.dataset AND a.table_name = b.table_name
                     AND a.column_name = b.column_name
  WHERE a.column_name IS NULL OR b.column_name IS NULL
     OR a.data_type IS DISTINCT FROM b.data_type OR a.mode IS DISTINCT FROM b.mode)"""

SCHEMA_DIFF = f"WITH {_SCHEMA_DIFF_BODY} SELECT * FROM sd"

TYPE_DRIFT_SUMMARY = f"""WITH {_SCHEMA_DIFF_BODY}
SELECT type_a, mode_a, type_b, mode_b, count(*) AS n_columns,
       count(DISTINCT (dataset, table_name)) AS n_tables
FROM sd WHERE change = 'different_definitions' GROUP BY ALL"""

DETECT_JOIN_KEYS = """
WITH c AS (SELECT DISTINCT env, dataset, table_name, ordinal, column_name, data_type, mode FROM lake_columns)
SELECT a.dataset, a.table_name, a.column_name,
       CAST(row_number() OVER (PARTITION BY a.dataset, a.table_name ORDER BY a.ordinal, a.column_name) AS INTEGER) AS key_rank
FROM c a JOIN c b ON a.dataset = b.dataset AND a.table_name = b.table_name
  AND a.column_name = b.column_name AND a.data_type = b.data_type
WHERE a.env = 'preprod' AND b.env = 'prod' AND a.mode <> 'REPEATED' AND b.mode <> 'REPEATED'"""

_INVENTORY_DIFF_BODY = """
l AS (SELECT DISTINCT dataset, table_name FROM lake_tables WHERE env = 'preprod'),
r AS (SELECT DISTINCT dataset, table_name FROM lake_tables WHERE env = 'prod'),
inv AS (
  SELECT coalesce(l.dataset, r.dataset) AS dataset, coalesce(l.table_name, r.table_name) AS table_name,
         CASE WHEN l.dataset IS NOT NULL AND r.dataset IS NOT NULL THEN 'in both'
              WHEN l.dataset IS NOT NULL THEN 'only in preprod' ELSE 'only in prod' END AS status
  FROM l FULL JOIN r ON l.dataset = r.dataset AND l.table_name = r.table_name)"""

INVENTORY_DIFF = f"WITH {_INVENTORY_DIFF_BODY} SELECT * FROM inv"

INVENTORY_DIFF_BY_DATASET = f"""WITH {_INVENTORY_DIFF_BODY}
SELECT dataset, count(*) FILTER (WHERE status = 'in both') AS in_both,
       count(*) FILTER (WHERE status = 'only in preprod') AS only_preprod,
       count(*) FILTER (WHERE status = 'only in prod') AS only_prod, count(*) AS total
FROM inv GROUP BY dataset"""

ENVIRONMENT_COMPARISON = f"""WITH {_INVENTORY_DIFF_BODY}
SELECT TIMESTAMPTZ '2026-07-01 00:00:00+00' AS run_time, dataset, table_name, status FROM inv"""

INVENTORY_DIFF_EXPORT = f"""WITH {_INVENTORY_DIFF_BODY},
lines AS (
  SELECT 0 AS s, 0 AS p, NULL AS d, NULL AS t, '✅ Tables in both:' AS line
  UNION ALL SELECT 0, 2, NULL, NULL, ''
  UNION ALL SELECT 1, 0, NULL, NULL, '❌ Only in preprod:'
  UNION ALL SELECT 1, 2, NULL, NULL, ''
  UNION ALL SELECT 2, 0, NULL, NULL, '❌ Only in prod:'
  UNION ALL SELECT CASE status WHEN 'in both' THEN 0 WHEN 'only in preprod' THEN 1 ELSE 2 END,
                   1, dataset, table_name, dataset || '.' || table_name FROM inv)
SELECT CAST(row_number() OVER (ORDER BY s, p, d, t) AS BIGINT) AS line_no, line FROM lines"""

JOB_LOG_DEDUP = "SELECT DISTINCT * FROM sync_log"

JOB_LOG_RUN_SUMMARY = """
SELECT job_run_id, count(*) FILTER (WHERE status = 'updated') AS updated,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'unmatched') AS unmatched,
       count(*) FILTER (WHERE status = 'error') AS error, count(*) AS total,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM (SELECT DISTINCT * FROM sync_log) GROUP BY job_run_id"""

_LATEST_BODY = """
ranked AS (
  SELECT *, lower(column_name) AS column_key,
         row_number() OVER (PARTITION BY target_dataset, table_name, lower(column_name)
                            ORDER BY timestamp DESC, job_run_id DESC, status DESC,
                                     column_metadata DESC NULLS LAST, column_name DESC NULLS LAST) AS rn
  FROM sync_log),
latest AS (
  SELECT target_dataset, table_name, column_key, status, column_metadata, job_run_id, timestamp AS last_ts
  FROM ranked WHERE rn = 1)"""

JOB_LOG_LATEST_STATUS = f"WITH {_LATEST_BODY} SELECT * FROM latest"

JOB_LOG_FLAPPING_COLUMNS = """
SELECT target_dataset, table_name, lower(column_name) AS column_key,
       count(DISTINCT job_run_id) AS n_runs, count(DISTINCT column_metadata) AS n_texts,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM sync_log WHERE status = 'updated'
GROUP BY target_dataset, table_name, lower(column_name)
HAVING count(DISTINCT job_run_id) >= 2 AND count(DISTINCT column_metadata) >= 2"""

JOB_LOG_LATE_ROWS = r"""
WITH runs AS (
  SELECT job_run_id,
         CAST(regexp_replace(job_run_id,
              '^job_(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})(\.\d+)?([+-]\d{2})-(\d{2})$',
              '\1 \2:\3:\4\5\6:\7') AS TIMESTAMPTZ) AS run_start
  FROM (SELECT DISTINCT job_run_id FROM sync_log)),
nxt AS (
  SELECT job_run_id, lead(job_run_id) OVER (ORDER BY run_start, job_run_id) AS next_run_id,
         lead(run_start) OVER (ORDER BY run_start, job_run_id) AS next_start FROM runs)
SELECT l.job_run_id, l.timestamp, l.status, l.table_name, l.column_name, n.next_run_id
FROM sync_log l JOIN nxt n USING (job_run_id)
WHERE n.next_run_id IS NOT NULL AND l.timestamp >= n.next_start"""

APPLIED_DESCRIPTION_CHECK = f"""WITH {_LATEST_BODY},
cat AS (SELECT DISTINCT dataset, table_name, column_name, description FROM lake_columns WHERE env = 'prod')
SELECT c.dataset, c.table_name, c.column_name, l.column_metadata AS logged_text,
       c.description AS current_description, l.last_ts
FROM latest l JOIN cat c ON l.target_dataset = c.dataset AND l.table_name = c.table_name
  AND l.column_key = lower(c.column_name)
WHERE l.status = 'updated' AND coalesce({_strip('c.description')}, '') <> l.column_metadata"""

ENV_AUDIT_RUN_SUMMARY = """
WITH d AS (SELECT run_time, dataset, table_name, status, count(*) AS copies FROM env_audit GROUP BY ALL)
SELECT run_time, count(*) FILTER (WHERE status = 'in both') AS in_both,
       count(*) FILTER (WHERE status = 'only in preprod') AS only_preprod,
       count(*) FILTER (WHERE status = 'only in prod') AS only_prod,
       bool_or(copies > 1) AS written_twice
FROM d GROUP BY run_time"""

ENV_AUDIT_LATEST_SNAPSHOT = """
SELECT DISTINCT dataset, table_name, status FROM env_audit
WHERE run_time = (SELECT max(run_time) FROM env_audit)"""

_AUDIT_GRID = """
runs AS (SELECT run_time, row_number() OVER (ORDER BY run_time) AS run_no
         FROM (SELECT DISTINCT run_time FROM env_audit)),
tabs AS (SELECT DISTINCT dataset, table_name FROM env_audit),
st AS (SELECT dataset, table_name, run_time, max(status) AS status FROM env_audit GROUP BY ALL),
grid AS (
  SELECT t.dataset, t.table_name, r.run_time, r.run_no, coalesce(s.status, 'absent') AS status
  FROM tabs t CROSS JOIN runs r
  LEFT JOIN st s ON s.dataset = t.dataset AND s.table_name = t.table_name AND s.run_time = r.run_time)"""

ENV_AUDIT_TRANSITIONS = f"""WITH {_AUDIT_GRID},
h AS (SELECT *, coalesce(lag(status) OVER (PARTITION BY dataset, table_name ORDER BY run_no), 'absent') AS prev
      FROM grid)
SELECT dataset, table_name, run_time, prev AS from_status, status AS to_status
FROM h WHERE prev <> status"""

ENV_AUDIT_TIME_TO_PROMOTION = """
WITH f AS (SELECT dataset, table_name, min(run_time) AS first_preprod FROM env_audit
           WHERE status = 'only in preprod' GROUP BY ALL),
p AS (SELECT f.dataset, f.table_name, f.first_preprod, min(e.run_time) AS promoted
      FROM f JOIN env_audit e ON e.dataset = f.dataset AND e.table_name = f.table_name
      WHERE e.status = 'in both' GROUP BY ALL HAVING min(e.run_time) > f.first_preprod)
SELECT dataset, table_name, first_preprod, promoted,
       (epoch_us(promoted) - epoch_us(first_preprod)) / 86400000000.0 AS days FROM p"""

ENV_AUDIT_STALE_PREPROD = f"""WITH {_AUDIT_GRID},
lastrun AS (SELECT max(run_no) AS n, max(run_time) AS t FROM runs),
brk AS (SELECT dataset, table_name, max(run_no) AS last_break FROM grid
        WHERE status <> 'only in preprod' GROUP BY ALL),
cur AS (SELECT g.dataset, g.table_name FROM grid g, lastrun WHERE g.run_no = lastrun.n
        AND g.status = 'only in preprod'),
s AS (SELECT c.dataset, c.table_name, min(g.run_time) AS since
      FROM cur c JOIN grid g USING (dataset, table_name)
      LEFT JOIN brk b USING (dataset, table_name)
      WHERE g.run_no > coalesce(b.last_break, 0) GROUP BY ALL)
SELECT s.dataset, s.table_name, s.since, (epoch_us(lastrun.t) - epoch_us(s.since)) / 86400000000.0 AS days
FROM s, lastrun WHERE (epoch_us(lastrun.t) - epoch_us(s.since)) / 86400000000.0 >= 30"""

# ------------------------------------------------------------------ records


def _record_diff(a: str, b: str, keys: list[str], row_a: str = "a", row_b: str = "b") -> str:
    on = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    ka = ", ".join(f"a.{k}" for k in keys)
    kb = ", ".join(f"b.{k}" for k in keys)
    first = keys[0]
    return f"""
SELECT 'only_in_a' AS diff_type, {ka} FROM {a} a
  WHERE NOT EXISTS (SELECT 1 FROM {b} b WHERE {on})
UNION ALL
SELECT 'only_in_b', {kb} FROM {b} b
  WHERE NOT EXISTS (SELECT 1 FROM {a} a WHERE {on})
UNION ALL
SELECT 'mismatched', {ka} FROM {a} a JOIN {b} b ON {on}
  WHERE {row_a} IS DISTINCT FROM {row_b}"""


RECORD_DIFF = _record_diff("preprod_orders", "prod_orders", ["order_key"])

RECORDS_ONLY_IN_A = f"SELECT order_key FROM ({RECORD_DIFF}) WHERE diff_type = 'only_in_a'"
RECORDS_ONLY_IN_B = f"SELECT order_key FROM ({RECORD_DIFF}) WHERE diff_type = 'only_in_b'"
RECORDS_MISMATCHED = f"SELECT order_key FROM ({RECORD_DIFF}) WHERE diff_type = 'mismatched'"

RECORD_DIFF_SUMMARY = f"""
SELECT t.diff_type, count(d.diff_type) AS n
FROM (VALUES ('only_in_a'), ('only_in_b'), ('mismatched')) t(diff_type)
LEFT JOIN ({RECORD_DIFF}) d ON d.diff_type = t.diff_type GROUP BY t.diff_type"""

SAMPLE_RECORD_DIFF = f"""
SELECT diff_type, order_key FROM (
  SELECT *, row_number() OVER (PARTITION BY diff_type ORDER BY order_key NULLS FIRST) AS rn
  FROM ({RECORD_DIFF})) WHERE rn <= 5"""

RECORD_DIFF_COMPOSITE_KEY = _record_diff("preprod_orders", "prod_orders", ["customer_key", "order_key"])

RECORD_DIFF_COMMON_COLUMNS = _record_diff(
    "preprod_customers", "prod_customers", ["customer_key"],
    "(a.customer_key, a.customer_id, a.full_name, a.email, a.phone, a.country)",
    "(b.customer_key, b.customer_id, b.full_name, b.email, b.phone, b.country)")

LINEITEM_SELF_COMPARISON = """
WITH f1 AS (SELECT * FROM lineitem WHERE l_orderkey IS NOT NULL),
f2 AS (SELECT * FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL),
k1 AS (SELECT count(*) AS n FROM f1 GROUP BY l_orderkey),
r1 AS (SELECT count(*) AS n FROM f1 GROUP BY f1),
k2 AS (SELECT count(*) AS n FROM f2 GROUP BY l_orderkey, l_linenumber),
r2 AS (SELECT count(*) AS n FROM f2 GROUP BY f2),
lonely AS (SELECT (SELECT count(*) FROM lineitem) - (SELECT count(*) FROM f1) AS n1,
                  (SELECT count(*) FROM lineitem) - (SELECT count(*) FROM f2) AS n2)
SELECT 'l_orderkey' AS key_columns, 'only_in_a' AS diff_type, n1 AS n FROM lonely
UNION ALL SELECT 'l_orderkey', 'only_in_b', n1 FROM lonely
UNION ALL SELECT 'l_orderkey', 'mismatched', (SELECT sum(n * n) FROM k1) - (SELECT sum(n * n) FROM r1)
UNION ALL SELECT 'l_orderkey,l_linenumber', 'only_in_a', n2 FROM lonely
UNION ALL SELECT 'l_orderkey,l_linenumber', 'only_in_b', n2 FROM lonely
UNION ALL SELECT 'l_orderkey,l_linenumber', 'mismatched', (SELECT sum(n * n) FROM k2) - (SELECT sum(n * n) FROM r2)"""

_TABLE_REPORT = """
SELECT 'rows_a' AS metric, (SELECT count(*) FROM {a}) AS value, NULL AS key_column
UNION ALL SELECT 'rows_b', (SELECT count(*) FROM {b}), NULL
UNION ALL SELECT 'columns_only_in_a', {only_a}, NULL
UNION ALL SELECT 'columns_only_in_b', {only_b}, NULL
UNION ALL SELECT 'columns_different_definitions', {diff}, NULL
UNION ALL SELECT 'records_' || t.diff_type, count(d.diff_type), '{key}'
FROM (VALUES ('only_in_a'), ('only_in_b'), ('mismatched')) t(diff_type)
LEFT JOIN ({rd}) d ON d.diff_type = t.diff_type GROUP BY t.diff_type"""

TABLE_COMPARISON_REPORT = _TABLE_REPORT.format(
    a="preprod_orders", b="prod_orders", only_a=0, only_b=0, diff=0, key="order_key",
    rd=RECORD_DIFF)

CUSTOMER_TABLE_COMPARISON = _TABLE_REPORT.format(
    a="preprod_customers", b="prod_customers", only_a=1, only_b=1, diff=1, key="customer_key",
    rd=_record_diff("preprod_customers", "prod_customers", ["customer_key"], "1", "2"))

ROW_COUNTS = """
SELECT 'preprod_orders' AS table_name, count(*) AS row_count FROM preprod_orders
UNION ALL SELECT 'prod_orders', count(*) FROM prod_orders
UNION ALL SELECT 'preprod_customers', count(*) FROM preprod_customers
UNION ALL SELECT 'prod_customers', count(*) FROM prod_customers"""


def _key_profile(key: str) -> str:
    return f"""
SELECT '{key}' AS key_column,
  (SELECT count(*) FROM preprod_orders) AS rows_a, (SELECT count(*) FROM prod_orders) AS rows_b,
  (SELECT count(*) FROM preprod_orders WHERE {key} IS NULL) AS nulls_a,
  (SELECT count(*) FROM prod_orders WHERE {key} IS NULL) AS nulls_b,
  (SELECT count(DISTINCT {key}) FROM preprod_orders) AS distinct_a,
  (SELECT count(DISTINCT {key}) FROM prod_orders) AS distinct_b,
  (SELECT count(*) FROM (SELECT {key} FROM preprod_orders WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_a,
  (SELECT count(*) FROM (SELECT {key} FROM prod_orders WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_b,
  greatest((SELECT max(c) FROM (SELECT count(*) c FROM preprod_orders WHERE {key} IS NOT NULL GROUP BY {key})),
           (SELECT max(c) FROM (SELECT count(*) c FROM prod_orders WHERE {key} IS NOT NULL GROUP BY {key}))) AS max_per_key,
  (SELECT count(*) FROM preprod_orders a JOIN prod_orders b ON a.{key} = b.{key}) AS pairs"""


KEY_UNIQUENESS_PROFILE = _key_profile("order_key") + " UNION ALL " + _key_profile("customer_key")

_ORDER_COLUMNS = ["customer_key", "order_date", "total_amount", "currency", "status", "channel",
                  "tags", "shipping", "note", "discount", "updated_at"]

MISMATCH_BY_COLUMN = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE a.{c} IS DISTINCT FROM b.{c}) AS n_pairs "
    f"FROM preprod_orders a JOIN prod_orders b ON a.order_key = b.order_key" for c in _ORDER_COLUMNS)

PARTITION_RECONCILIATION = """
WITH a AS (SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS rows_a,
                  coalesce(sum(total_amount), 0)::DECIMAL(38,9) AS amount_a FROM preprod_orders GROUP BY 1),
b AS (SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS rows_b,
             coalesce(sum(total_amount), 0)::DECIMAL(38,9) AS amount_b FROM prod_orders GROUP BY 1)
SELECT coalesce(a.month, b.month) AS month, coalesce(rows_a, 0) AS rows_a, coalesce(rows_b, 0) AS rows_b,
       coalesce(amount_a, 0)::DECIMAL(38,9) AS amount_a, coalesce(amount_b, 0)::DECIMAL(38,9) AS amount_b,
       coalesce(rows_b, 0) - coalesce(rows_a, 0) AS rows_diff,
       (coalesce(amount_b, 0) - coalesce(amount_a, 0))::DECIMAL(38,9) AS amount_diff
FROM a FULL JOIN b ON a.month = b.month"""

CUSTOMER_AMOUNT_RECONCILIATION = """
WITH a AS (SELECT customer_key, count(*) AS orders_a, coalesce(sum(total_amount), 0) AS amount_a
           FROM preprod_orders GROUP BY 1),
b AS (SELECT customer_key, count(*) AS orders_b, coalesce(sum(total_amount), 0) AS amount_b
      FROM prod_orders GROUP BY 1),
j AS (SELECT coalesce(a.customer_key, b.customer_key) AS customer_key,
             coalesce(orders_a, 0) AS orders_a, coalesce(orders_b, 0) AS orders_b,
             coalesce(amount_a, 0)::DECIMAL(38,9) AS amount_a, coalesce(amount_b, 0)::DECIMAL(38,9) AS amount_b
      FROM a FULL JOIN b ON a.customer_key IS NOT DISTINCT FROM b.customer_key)
SELECT * FROM j WHERE orders_a <> orders_b OR amount_a <> amount_b"""

REFERENTIAL_ORPHANS = """
SELECT 'preprod' AS env, order_key, customer_key FROM preprod_orders o
WHERE customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM preprod_customers c WHERE c.customer_key = o.customer_key)
UNION ALL
SELECT 'prod', order_key, customer_key FROM prod_orders o
WHERE customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prod_customers c WHERE c.customer_key = o.customer_key)"""

DUPLICATE_ROWS_REPORT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeated"
    for t in ("lake_tables", "lake_columns", "column_dictionary", "sync_log", "env_audit",
              "preprod_orders", "prod_orders", "preprod_customers", "prod_customers"))

# ------------------------------------------------------------------ descriptions

DICTIONARY_ENTRIES = f"""
SELECT target_dataset_name AS dataset, table_name, column_name, {_strip('column_metadata')} AS description
FROM column_dictionary WHERE column_metadata IS NOT NULL"""

_RESOLVE_BODY = f"""
e AS ({DICTIONARY_ENTRIES}),
t AS (SELECT dataset, table_name, max(fetch_error) AS fetch_error, max(table_type) AS table_type
      FROM lake_tables WHERE env = 'prod' GROUP BY ALL),
cols AS (SELECT DISTINCT dataset, table_name, ordinal, column_name, description FROM lake_columns WHERE env = 'prod'),
pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, table_name, lower(column_name)
                                                 ORDER BY ordinal DESC) AS rn FROM cols) WHERE rn = 1),
res AS (
  SELECT e.*, CASE WHEN t.dataset IS NOT NULL AND t.fetch_error IS NULL THEN p.column_name END AS resolved_column,
         CASE WHEN t.dataset IS NOT NULL AND t.fetch_error IS NULL THEN p.description END AS current_description,
         CASE WHEN t.dataset IS NULL THEN 'table_not_found'
              WHEN t.fetch_error IS NOT NULL THEN 'table_unreadable'
              WHEN p.column_name IS NULL THEN 'column_not_found' END AS reason,
         t.table_type
  FROM e LEFT JOIN t ON e.dataset = t.dataset AND e.table_name = t.table_name
  LEFT JOIN pick p ON e.dataset = p.dataset AND e.table_name = p.table_name
                  AND lower(e.column_name) = lower(p.column_name))"""

RESOLVE_DICTIONARY = f"""WITH {_RESOLVE_BODY}
SELECT dataset, table_name, column_name, description, resolved_column, current_description, reason FROM res"""

_PLAN_BODY = f"""{_RESOLVE_BODY},
ranked AS (
  SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (
                PARTITION BY dataset, table_name, resolved_column, reason IS NULL
                ORDER BY description DESC, column_name DESC) END AS rk
  FROM res),
plan AS (
  SELECT dataset, table_name, column_name, description, resolved_column, current_description,
         CASE WHEN reason = 'table_unreadable' THEN 'error'
              WHEN reason IS NOT NULL THEN 'unmatched'
              WHEN rk > 1 THEN 'skipped'
              WHEN coalesce({_strip('current_description')}, '') = description THEN 'skipped'
              ELSE 'updated' END AS status,
         CASE WHEN reason IS NOT NULL THEN reason
              WHEN rk > 1 THEN 'duplicate'
              WHEN coalesce({_strip('current_description')}, '') = description THEN 'unchanged'
              ELSE 'changed' END AS reason,
         table_type
  FROM ranked),
outcome AS (
  SELECT dataset, table_name, column_name, resolved_column, description,
         CASE WHEN status = 'updated' AND table_type IN ('VIEW', 'MATERIALIZED_VIEW') THEN 'error' ELSE status END AS status,
         CASE WHEN status = 'updated' AND table_type IN ('VIEW', 'MATERIALIZED_VIEW') THEN 'write_failed' ELSE reason END AS reason
  FROM plan)"""

PLAN_DESCRIPTION_SYNC = f"""WITH {_PLAN_BODY}
SELECT dataset, table_name, column_name, description, resolved_column, current_description, status, reason FROM plan"""

DESCRIPTION_SYNC = f"WITH {_PLAN_BODY} SELECT * FROM outcome"

DESCRIPTION_SYNC_RESTART = f"""WITH {_PLAN_BODY}
SELECT dataset, table_name, column_name, resolved_column, description,
       CASE WHEN status = 'updated' THEN 'skipped' ELSE status END AS status,
       CASE WHEN status = 'updated' THEN 'unchanged' ELSE reason END AS reason
FROM outcome"""

SYNC_SUMMARY = f"""WITH {_PLAN_BODY}
SELECT dataset, table_name, count(*) FILTER (WHERE status = 'updated') AS updated,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'unmatched') AS unmatched,
       count(*) FILTER (WHERE status = 'error') AS error, count(*) AS total
FROM outcome GROUP BY dataset, table_name"""

SYNC_TOTALS = f"""WITH {_PLAN_BODY}
SELECT 'job_2026-07-01T00-00-00+00-00' AS run_id, count(*) FILTER (WHERE status = 'updated') AS updated,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'unmatched') AS unmatched,
       count(*) FILTER (WHERE status = 'error') AS error, count(*) AS total_columns
FROM outcome"""

DESCRIPTION_SYNC_CONVERGENCE = f"""WITH {_PLAN_BODY},
r1 AS (SELECT 1 AS round, count(*) FILTER (WHERE status = 'updated') AS updated,
              count(*) FILTER (WHERE status = 'skipped') AS skipped,
              count(*) FILTER (WHERE status = 'unmatched') AS unmatched,
              count(*) FILTER (WHERE status = 'error') AS error, count(*) AS total FROM outcome)
SELECT * FROM r1
UNION ALL SELECT 2, 0, skipped + updated, unmatched, error, total FROM r1 WHERE updated > 0"""

_MERGED_BODY = f"""{_PLAN_BODY},
cat AS (SELECT DISTINCT dataset, table_name, ordinal, column_name, data_type, mode, description
        FROM lake_columns WHERE env = 'prod'),
merged AS (
  SELECT c.dataset, c.table_name, c.ordinal, c.column_name, c.data_type, c.mode,
         CASE WHEN o.resolved_column IS NOT NULL THEN o.description ELSE c.description END AS description
  FROM cat c LEFT JOIN (SELECT * FROM outcome WHERE status = 'updated') o
    ON c.dataset = o.dataset AND c.table_name = o.table_name AND c.column_name = o.resolved_column)"""

DESCRIPTION_CATALOG_MERGE = f"WITH {_MERGED_BODY} SELECT * FROM merged"

UNDOCUMENTED_COLUMNS = f"""WITH {_MERGED_BODY}
SELECT m.dataset, m.table_name, m.column_name,
       EXISTS (SELECT 1 FROM column_dictionary d WHERE d.target_dataset_name = m.dataset
               AND d.table_name = m.table_name AND lower(d.column_name) = lower(m.column_name)) AS has_entry
FROM merged m WHERE coalesce({_strip('m.description')}, '') = ''"""

DESCRIPTION_COVERAGE = f"""WITH {_MERGED_BODY},
b AS (SELECT dataset, count(*) AS n_columns,
             count(*) FILTER (WHERE coalesce({_strip('description')}, '') <> '') AS documented_before
      FROM cat GROUP BY dataset),
a AS (SELECT dataset, count(*) FILTER (WHERE coalesce({_strip('description')}, '') <> '') AS documented_after
      FROM merged GROUP BY dataset)
SELECT b.dataset, n_columns, documented_before, documented_after,
       documented_after / n_columns AS share_after FROM b JOIN a USING (dataset)"""

DICTIONARY_CONFLICTS = f"""WITH {_RESOLVE_BODY}
SELECT dataset, table_name, resolved_column, count(*) AS n_entries, count(DISTINCT description) AS n_texts,
       arg_max(description, (description, column_name)) AS winner
FROM res WHERE reason IS NULL GROUP BY ALL HAVING count(DISTINCT description) >= 2"""

DICTIONARY_ORPHANS = f"""WITH {_RESOLVE_BODY}
SELECT dataset, table_name, column_name, max(reason) AS reason, count(*) AS n_entries
FROM res WHERE reason IN ('table_not_found', 'column_not_found') GROUP BY dataset, table_name, column_name"""

DICTIONARY_QUARANTINE = f"""
SELECT * FROM (
  SELECT target_dataset_name, table_name, column_name, column_metadata,
         CASE WHEN coalesce({_strip('target_dataset_name')}, '') = '' THEN 'missing_dataset'
              WHEN coalesce({_strip('table_name')}, '') = '' THEN 'missing_table'
              WHEN coalesce({_strip('column_name')}, '') = '' THEN 'missing_column'
              WHEN column_metadata IS NULL THEN 'missing_description' END AS problem
  FROM column_dictionary) WHERE problem IS NOT NULL"""

INCONSISTENT_DESCRIPTIONS = f"""
WITH c AS (SELECT DISTINCT dataset, table_name, column_name, description FROM lake_columns WHERE env = 'prod'),
t AS (SELECT dataset, table_name, lower(column_name) AS column_key, {_strip('description')} AS txt FROM c
      WHERE {_strip('description')} <> ''),
u AS (SELECT column_key, txt, count(*) AS uses FROM t GROUP BY ALL),
top AS (SELECT column_key, txt FROM (SELECT *, row_number() OVER (PARTITION BY column_key ORDER BY uses DESC, txt) AS rn FROM u) WHERE rn = 1)
SELECT t.column_key, count(DISTINCT (t.dataset, t.table_name)) AS n_tables, count(DISTINCT t.txt) AS n_texts,
       any_value(top.txt) AS top_text
FROM t JOIN top USING (column_key) GROUP BY t.column_key HAVING count(DISTINCT t.txt) >= 2"""

DESCRIPTION_DRIFT_BETWEEN_ENVS = f"""
WITH c AS (SELECT DISTINCT env, dataset, table_name, column_name, description FROM lake_columns)
SELECT a.dataset, a.table_name, a.column_name, a.description AS desc_preprod, b.description AS desc_prod
FROM c a JOIN c b ON a.dataset = b.dataset AND a.table_name = b.table_name AND a.column_name = b.column_name
WHERE a.env = 'preprod' AND b.env = 'prod'
  AND coalesce({_strip('a.description')}, '') <> coalesce({_strip('b.description')}, '')"""

# ------------------------------------------------------------------ streaming (final state)

JOB_LOG_STREAM_RUN_SUMMARY = JOB_LOG_RUN_SUMMARY

JOB_LOG_STREAM_HOURLY = """
SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS window_start, status, count(*) AS n
FROM (SELECT DISTINCT * FROM sync_log) GROUP BY ALL"""

ENV_AUDIT_STREAM_LATEST = """
WITH m AS (SELECT dataset, table_name, min(run_time) AS first_run, max(run_time) AS last_run
           FROM env_audit GROUP BY dataset, table_name)
SELECT m.dataset, m.table_name,
       (SELECT max(e.status) FROM env_audit e WHERE e.dataset = m.dataset AND e.table_name = m.table_name
                                              AND e.run_time = m.last_run) AS status,
       m.first_run, m.last_run
FROM m"""

RECORD_DIFF_INCREMENTAL = RECORD_DIFF_SUMMARY

# ------------------------------------------------------------------ further governance reports

COLUMN_TYPE_CONFLICTS = """
WITH c AS (SELECT DISTINCT dataset, table_name, column_name, data_type FROM lake_columns WHERE env = 'prod')
SELECT lower(column_name) AS column_key, count(DISTINCT data_type) AS n_types,
       count(DISTINCT (dataset, table_name)) AS n_tables, list_sort(list(DISTINCT data_type)) AS types
FROM c GROUP BY lower(column_name) HAVING count(DISTINCT data_type) >= 2"""

TABLE_DRIFT_SCORECARD = f"""
WITH c AS (SELECT DISTINCT env, dataset, table_name, column_name, data_type, mode, description FROM lake_columns),
a AS (SELECT * FROM c WHERE env = 'preprod'), b AS (SELECT * FROM c WHERE env = 'prod'),
j AS (SELECT coalesce(a.dataset, b.dataset) AS dataset, coalesce(a.table_name, b.table_name) AS table_name,
             a.column_name AS ca, b.column_name AS cb, a.data_type AS ta, b.data_type AS tb,
             a.mode AS ma, b.mode AS mb, a.description AS da, b.description AS db
      FROM a FULL JOIN b ON a.dataset = b.dataset AND a.table_name = b.table_name AND a.column_name = b.column_name)
SELECT dataset, table_name, count(ca) AS columns_a, count(cb) AS columns_b,
       count(*) FILTER (WHERE cb IS NULL) AS only_in_a, count(*) FILTER (WHERE ca IS NULL) AS only_in_b,
       count(*) FILTER (WHERE ca IS NOT NULL AND cb IS NOT NULL AND (ta <> tb OR ma <> mb)) AS different_definitions,
       count(*) FILTER (WHERE ca IS NOT NULL AND cb IS NOT NULL
                        AND coalesce({_strip('da')}, '') <> coalesce({_strip('db')}, '')) AS description_drifts
FROM j GROUP BY dataset, table_name HAVING count(ca) > 0 AND count(cb) > 0"""

SYNC_RUN_GAPS = r"""
WITH runs AS (
  SELECT job_run_id,
         CAST(CAST(regexp_replace(job_run_id,
              '^job_(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})(\.\d+)?([+-]\d{2})-(\d{2})$',
              '\1 \2:\3:\4\5\6:\7') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT DISTINCT job_run_id FROM sync_log)),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM runs)
SELECT cal.day, (SELECT max(job_run_id) FROM runs r WHERE r.day = (SELECT max(day) FROM runs r2 WHERE r2.day < cal.day))
       AS previous_run_id
FROM cal WHERE cal.day NOT IN (SELECT day FROM runs)"""

DESCRIPTION_HISTORY = """
WITH u AS (SELECT DISTINCT target_dataset, table_name, lower(column_name) AS column_key, job_run_id, timestamp,
                           column_metadata
           FROM sync_log WHERE status = 'updated')
SELECT target_dataset, table_name, column_key,
       row_number() OVER w AS change_no, job_run_id, timestamp, column_metadata AS text,
       lag(column_metadata) OVER w AS previous_text
FROM u WINDOW w AS (PARTITION BY target_dataset, table_name, column_key
                    ORDER BY timestamp, job_run_id, column_metadata)"""

# ------------------------------------------------------------------ deployments and drift

# The members of a stored record in order of their names, as text.
_CANONICAL = "(SELECT string_agg(key || ':' || CAST(value AS VARCHAR), ',' ORDER BY key) FROM json_each(record))"

DEPLOYMENT_VALIDATION = f"""
WITH sd AS ({SCHEMA_DIFF}),
t AS (SELECT dataset, table_name, bool_or(env = 'preprod') AS in_a, bool_or(env = 'prod') AS in_b,
             bool_or(fetch_error IS NOT NULL) AS unreadable FROM lake_tables GROUP BY ALL),
r AS (SELECT env, dataset, table_name, {_CANONICAL} AS record FROM lake_rows),
n AS (SELECT dataset, table_name, record, count(*) FILTER (WHERE env = 'preprod') AS a,
             count(*) FILTER (WHERE env = 'prod') AS b FROM r GROUP BY ALL)
SELECT dataset, table_name,
       CASE WHEN NOT in_b THEN 'only in preprod' WHEN NOT in_a THEN 'only in prod' WHEN unreadable THEN 'unreadable'
            WHEN (dataset, table_name) IN (SELECT (dataset, table_name) FROM sd) THEN 'schema differs'
            WHEN (dataset, table_name) IN (SELECT (dataset, table_name) FROM n WHERE a <> b) THEN 'data differs'
            ELSE 'same' END AS verdict
FROM t"""

RENAMED_TABLE_PAIRS = f"""
WITH {_INVENTORY_DIFF_BODY},
c AS (SELECT DISTINCT r.env, r.dataset, r.table_name, r.record
      FROM lake_rows r JOIN inv i ON r.dataset = i.dataset AND r.table_name = i.table_name AND i.status = 'only in ' || r.env),
n AS (SELECT env, dataset, table_name, count(*) AS n FROM c GROUP BY ALL),
p AS (SELECT a.dataset AS preprod_dataset, a.table_name AS preprod_table, b.dataset AS prod_dataset,
             b.table_name AS prod_table, count(*) AS shared_records
      FROM c a JOIN c b ON a.env = 'preprod' AND b.env = 'prod' AND a.record = b.record GROUP BY ALL)
SELECT p.*, shared_records / (a.n + b.n - shared_records) AS similarity
FROM p JOIN n a ON a.env = 'preprod' AND a.dataset = preprod_dataset AND a.table_name = preprod_table
JOIN n b ON b.env = 'prod' AND b.dataset = prod_dataset AND b.table_name = prod_table"""

RENAMED_COLUMNS = f"""
WITH sd AS ({SCHEMA_DIFF}),
v AS (SELECT DISTINCT r.env, r.dataset, r.table_name, m.key AS column_name, CAST(m.value AS VARCHAR) AS value
      FROM lake_rows r, json_each(r.record) m WHERE CAST(m.value AS VARCHAR) <> 'null'),
c AS (SELECT v.* FROM v JOIN sd USING (dataset, table_name, column_name)
      WHERE change = CASE env WHEN 'preprod' THEN 'only_in_a' ELSE 'only_in_b' END),
n AS (SELECT env, dataset, table_name, column_name, count(*) AS n FROM c GROUP BY ALL),
p AS (SELECT a.dataset, a.table_name, a.column_name AS preprod_column, b.column_name AS prod_column, count(*) AS shared_values
      FROM c a JOIN c b ON a.env = 'preprod' AND b.env = 'prod' AND a.dataset = b.dataset
                       AND a.table_name = b.table_name AND a.value = b.value GROUP BY ALL)
SELECT p.*, shared_values / (a.n + b.n - shared_values) AS similarity
FROM p JOIN n a ON a.env = 'preprod' AND a.dataset = p.dataset AND a.table_name = p.table_name AND a.column_name = preprod_column
JOIN n b ON b.env = 'prod' AND b.dataset = p.dataset AND b.table_name = p.table_name AND b.column_name = prod_column"""

KEY_CANDIDATE_PROFILE_LAKE = f"""
WITH k AS (SELECT dataset, table_name, column_name AS key_column FROM ({DETECT_JOIN_KEYS}) WHERE key_rank = 1),
r AS (SELECT k.*, r.env, (SELECT CAST(value AS VARCHAR) FROM json_each(r.record)
                          WHERE key = key_column AND CAST(value AS VARCHAR) <> 'null') AS v
      FROM k JOIN lake_rows r USING (dataset, table_name)),
g AS (SELECT dataset, table_name, v, count(*) FILTER (WHERE env = 'preprod') AS a,
             count(*) FILTER (WHERE env = 'prod') AS b FROM r GROUP BY ALL),
p AS (SELECT dataset, table_name, sum(a) AS rows_a, sum(b) AS rows_b,
             sum(a) FILTER (WHERE v IS NULL) AS nulls_a, sum(b) FILTER (WHERE v IS NULL) AS nulls_b,
             count(v) FILTER (WHERE a > 0) AS distinct_a, count(v) FILTER (WHERE b > 0) AS distinct_b,
             count(v) FILTER (WHERE a > 1) AS repeated_a, count(v) FILTER (WHERE b > 1) AS repeated_b,
             max(greatest(a, b)) FILTER (WHERE v IS NOT NULL) AS max_per_key,
             sum(a * b) FILTER (WHERE v IS NOT NULL) AS pairs
      FROM g GROUP BY ALL)
SELECT k.*, CAST(coalesce(COLUMNS(p.* EXCLUDE (dataset, table_name)), 0) AS BIGINT)
FROM k LEFT JOIN p USING (dataset, table_name)"""

PREPROD_ORDERS_REFRESH = """
WITH u AS (SELECT * REPLACE (CASE WHEN discount = 0 THEN 0.0 ELSE discount END AS discount), 1 AS n FROM prod_orders
           UNION ALL
           SELECT * REPLACE (CASE WHEN discount = 0 THEN 0.0 ELSE discount END AS discount), -1 AS n FROM preprod_orders),
g AS (SELECT * EXCLUDE (n), sum(n) AS n FROM u GROUP BY ALL)
SELECT CASE WHEN n > 0 THEN 'insert' ELSE 'delete' END AS action, abs(n) AS copies, * EXCLUDE (n) FROM g WHERE n <> 0"""


def _rekeyed(columns: list[str]) -> str:
    def struct(kept: list[str]) -> str:
        return "ROW(" + ", ".join(kept) + ")"

    parts = ["""r0 AS MATERIALIZED (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT 'a' AS side, * FROM preprod_orders p WHERE NOT EXISTS (SELECT 1 FROM prod_orders q WHERE q.order_key = p.order_key)
    UNION ALL
    SELECT 'b' AS side, * FROM prod_orders q WHERE NOT EXISTS (SELECT 1 FROM preprod_orders p WHERE p.order_key = q.order_key)))"""]
    for i, column in enumerate([None, *columns]):
        order = "order_key NULLS FIRST" + (f", {column} NULLS FIRST" if column else "")
        same = struct([c for c in columns if c != column])
        parts.append(f"""s{i} AS MATERIALIZED (SELECT *, {same} AS same, row_number() OVER (PARTITION BY side, {same} ORDER BY {order}) AS place FROM r{i}),
m{i} AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b, a.order_key AS order_key_a, b.order_key AS order_key_b, a.customer_key, a.updated_at,
         {f"'{column}'" if column else 'CAST(NULL AS VARCHAR)'} AS changed_column
  FROM s{i} a JOIN s{i} b ON a.side = 'a' AND b.side = 'b' AND a.same = b.same AND a.place = b.place),
r{i + 1} AS MATERIALIZED (SELECT * FROM r{i} WHERE id NOT IN (SELECT a FROM m{i} UNION ALL SELECT b FROM m{i}))""")
    return "WITH " + ",\n".join(parts) + "\n" + " UNION ALL ".join(
        f"SELECT * EXCLUDE (a, b) FROM m{i}" for i in range(len(columns) + 1))


REKEYED_RECORDS = _rekeyed(_ORDER_COLUMNS)

SYNC_WHILE_ABSENT = """
WITH l AS (SELECT *, (SELECT max(run_time) FROM env_audit e WHERE e.run_time <= s.timestamp) AS audit_run FROM sync_log s)
SELECT job_run_id, timestamp, status, target_dataset, table_name, column_name, audit_run,
       CASE WHEN EXISTS (SELECT 1 FROM env_audit e WHERE e.dataset = target_dataset AND e.table_name = l.table_name
                                                     AND e.run_time = audit_run) THEN 'only in preprod' ELSE 'absent' END AS seen
FROM l
WHERE audit_run IS NOT NULL
  AND EXISTS (SELECT 1 FROM env_audit e WHERE e.dataset = target_dataset AND e.table_name = l.table_name)
  AND NOT EXISTS (SELECT 1 FROM env_audit e WHERE e.dataset = target_dataset AND e.table_name = l.table_name
                  AND e.run_time = audit_run AND e.status IN ('in both', 'only in prod'))"""


DESCRIPTION_ROLLBACK = f"""
WITH u AS (SELECT *, lower(column_name) AS k, timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS late
           FROM sync_log WHERE status = 'updated'),
c AS (SELECT DISTINCT dataset, table_name, column_name, description FROM lake_columns WHERE env = 'prod'),
r AS (SELECT dataset, table_name, column_name, description AS current_description,
             (SELECT column_metadata FROM u WHERE NOT late AND u.target_dataset = c.dataset AND u.table_name = c.table_name
              AND u.k = lower(c.column_name) ORDER BY timestamp DESC, job_run_id DESC, column_metadata DESC LIMIT 1) AS restored_description,
             (SELECT max(table_type) FROM lake_tables t WHERE t.env = 'prod' AND t.dataset = c.dataset
              AND t.table_name = c.table_name) AS table_type
      FROM c WHERE EXISTS (SELECT 1 FROM u WHERE late AND u.target_dataset = c.dataset AND u.table_name = c.table_name
                           AND u.k = lower(c.column_name)))
SELECT dataset, table_name, column_name, current_description, restored_description,
       CASE WHEN restored_description IS NULL THEN 'unmatched'
            WHEN coalesce({_strip('current_description')}, '') = {_strip('restored_description')} THEN 'skipped'
            WHEN table_type IN ('VIEW', 'MATERIALIZED_VIEW') THEN 'error' ELSE 'updated' END AS status
FROM r"""

DICTIONARY_CONSOLIDATION = f"""WITH {_PLAN_BODY}
SELECT dataset AS target_dataset_name, table_name, resolved_column AS column_name, max(description) AS column_metadata
FROM plan WHERE resolved_column IS NOT NULL GROUP BY ALL
UNION ALL
SELECT dataset, table_name, column_name, description FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, table_name, lower(column_name)
                               ORDER BY description DESC, column_name DESC) AS place
  FROM plan WHERE reason = 'table_unreadable') WHERE place = 1"""
