"""Whole-row equality for record comparison.

Two rows are equal when every compared column is equal: NULL equals NULL
and nothing else, strings compare by exact code points, arrays element by
element in order, structs field by field, doubles by number (NaN equals
NaN and 0.0 equals -0.0), decimals by value and timestamps to the
microsecond. Spark's null-safe equality on structs already has these
semantics; maps and variants are not comparable, so they are first turned
into comparable values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that make ``to_json`` keep NULL fields and microseconds, used where
# the two sides store a column under different types and only its text can
# be compared.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _needs_rewrite(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType, T.DoubleType, T.FloatType)):
        return True
    if isinstance(dt, T.ArrayType):
        return _needs_rewrite(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(_needs_rewrite(f.dataType) for f in dt.fields)
    return False


def comparable(col: Column, dt: T.DataType) -> Column:
    """A value of ``col`` that supports ``<=>``, grouping and join keys.

    Maps become their entries sorted by key, variants their JSON text.
    Floating-point values become their exact shortest text, with -0.0
    written as 0.0 (NaN has one text already): equality is unchanged, and
    rows without floating-point fields keep the hash partitioning of an
    aggregation when they are joined next, instead of being re-normalised
    and shuffled again. Arrays and structs are rewritten only where they
    contain such values.
    """
    if not _needs_rewrite(dt):
        return col
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))
    if isinstance(dt, T.VariantType):
        return F.to_json(col)
    if isinstance(dt, T.MapType):
        entries = F.transform(
            F.map_entries(col),
            lambda e: F.struct(comparable(e["key"], dt.keyType).alias("key"),
                               comparable(e["value"], dt.valueType).alias("value")))
        return F.array_sort(entries)
    if isinstance(dt, T.ArrayType):
        return F.transform(col, lambda x: comparable(x, dt.elementType))
    fields = [comparable(col[f.name], f.dataType).alias(f.name) for f in dt.fields]
    return F.when(col.isNotNull(), F.struct(*fields))


def null_safe_equal(left: Column, right: Column) -> Column:
    """NULL-safe equality, true when both sides are NULL."""
    return left.eqNullSafe(right)


def row_struct(df: DataFrame, columns: list[str]) -> Column:
    """One comparable struct of ``columns`` of ``df``, in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[comparable(F.col(c), types[c]).alias(c) for c in columns])


@dataclass(frozen=True)
class RowSignatures:
    """How the rows of two tables are compared.

    ``a`` and ``b`` are the per-side row values; when ``always_differ`` is
    true the two schemas can never produce equal rows and every pair of
    partnered rows is a mismatch.
    """

    a: Column | None
    b: Column | None
    compared: tuple[str, ...]
    always_differ: bool


def _as_text(name: str) -> Column:
    return F.to_json(F.struct(F.col(name)), JSON_OPTIONS)


def row_signatures(a: DataFrame, b: DataFrame, compare: str = "row") -> RowSignatures:
    """Build the row values that decide whether two partnered rows differ.

    ``compare="row"`` compares whole rows as a serialised record would: if
    the ordered column-name lists differ, no pair can be equal; a column
    stored under different types on the two sides is compared as JSON text.
    ``compare="common"`` compares only the columns present on both sides
    by exact name and with the same type.
    """
    if compare not in ("row", "common"):
        raise ValueError(f"compare must be 'row' or 'common', not {compare!r}")
    types_a = {f.name: f.dataType for f in a.schema.fields}
    types_b = {f.name: f.dataType for f in b.schema.fields}
    if compare == "row":
        if a.columns != b.columns:
            return RowSignatures(None, None, (), True)
        fields_a, fields_b = [], []
        for name in a.columns:
            if types_a[name].simpleString() == types_b[name].simpleString():
                fields_a.append(comparable(F.col(name), types_a[name]).alias(name))
                fields_b.append(comparable(F.col(name), types_b[name]).alias(name))
            else:
                fields_a.append(_as_text(name).alias(name))
                fields_b.append(_as_text(name).alias(name))
        return RowSignatures(F.struct(*fields_a), F.struct(*fields_b),
                             tuple(a.columns), False)
    shared = [n for n in a.columns
              if n in types_b and types_a[n].simpleString() == types_b[n].simpleString()]
    if not shared:
        return RowSignatures(F.struct(F.lit(0)), F.struct(F.lit(0)), (), False)
    return RowSignatures(row_struct(a, shared), row_struct(b, shared), tuple(shared), False)
