"""The sync planner against a direct statement of its rules, on random input."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeaudit.operators import descriptions as d
from lakeaudit.sources.dictionary import DICTIONARY_SCHEMA

TABLES = "dataset string, table_name string, table_type string, fetch_error string"
COLUMNS = ("dataset string, table_name string, ordinal int, column_name string, data_type string, "
           "mode string, description string")
# composed and decomposed forms of the same letter are different texts
TEXTS = [None, "", " ", "a", "A", " a\t", "b", "\u00e9", "e\u0301", "\u3000a"]


def expected_plan(dictionary, tables, columns):
    """Each entry's (status, reason), following the rules one by one."""
    table_state = {(ds, tb): err for ds, tb, _, err in tables}
    cols = {}
    for ds, tb, ordinal, name, _, _, desc in sorted(columns, key=lambda c: c[2]):
        cols[(ds, tb, name.lower())] = (name, desc)
    entries = [(ds, tb, col, text.strip()) for ds, tb, col, text in dictionary if text is not None]
    found = defaultdict(list)
    result = []
    for e in entries:
        ds, tb, col, text = e
        if ds is None or tb is None or (ds, tb) not in table_state:
            result.append((e, "unmatched", "table_not_found"))
        elif table_state[(ds, tb)] is not None:
            result.append((e, "error", "table_unreadable"))
        elif col is None or (ds, tb, col.lower()) not in cols:
            result.append((e, "unmatched", "column_not_found"))
        else:
            found[(ds, tb, cols[(ds, tb, col.lower())][0])].append(e)
    for (ds, tb, resolved), group in found.items():
        winner = max(group, key=lambda e: (e[3], e[2]))
        current = (cols[(ds, tb, resolved.lower())][1] or "").strip()
        rest = list(group)
        rest.remove(winner)
        result.append((winner, *(("skipped", "unchanged") if current == winner[3] else ("updated", "changed"))))
        result += [(e, "skipped", "duplicate") for e in rest]
    return Counter((e, s, r) for e, s, r in result)


names = st.sampled_from(["c", "C", "d", "x"])
entry = st.tuples(st.sampled_from(["ds", None]), st.sampled_from(["t", "u", "bad", "gone"]),
                  st.one_of(st.none(), names), st.sampled_from(TEXTS))
column = st.tuples(st.sampled_from(["t", "u"]), st.sampled_from(["c", "d", "Dd"]), st.sampled_from(TEXTS))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(dictionary=st.lists(entry, max_size=14), catalog=st.lists(column, max_size=6, unique_by=lambda c: (c[0], c[1].lower())))
def test_plan_follows_the_rules(spark, dictionary, catalog):
    tables = [("ds", "t", "TABLE", None), ("ds", "u", "VIEW", None), ("ds", "bad", "TABLE", "denied")]
    columns = [("ds", tb, i, name, "string", "NULLABLE", desc) for i, (tb, name, desc) in enumerate(catalog, 1)]
    dic = spark.createDataFrame(dictionary, DICTIONARY_SCHEMA)
    plan = d.plan_description_sync(d.dictionary_entries(dic), spark.createDataFrame(tables, TABLES),
                                   spark.createDataFrame(columns, COLUMNS))
    got = Counter(((r.dataset, r.table_name, r.column_name, r.description), r.status, r.reason)
                  for r in plan.collect())
    assert got == expected_plan(dictionary, tables, columns)
    assert sum(got.values()) == sum(1 for e in dictionary if e[3] is not None)
