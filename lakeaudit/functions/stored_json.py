"""Rows and values stored as JSON text, in a form that compares as text.

The canonical text of a value has the members of every object sorted by name
and no white space; numbers are written by value, so ``1.50`` and ``1.5`` are
equal, while the text ``"1"`` and the number ``1`` are not. White space, case
and Unicode form within texts and the order of arrays stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"


def canonical_json(record: Column | str) -> Column:
    """The canonical text of a JSON value; text that is no JSON stands for itself."""
    return F.coalesce(F.to_json(F.try_parse_json(record)), record if isinstance(record, Column) else F.col(record))


def json_members(record: Column | str) -> Column:
    """The members of a JSON object by exact name, each as a variant."""
    return F.from_json(record, "map<string,variant>")


def member_text(value: Column | str) -> Column:
    """The canonical text of a member's value; NULL for null and for a missing member."""
    return F.nullif(F.to_json(value), F.lit("null"))


def fits_type(value: Column, dt: T.DataType) -> Column:
    """Whether a JSON value (a variant) can be stored as ``dt``; null always can.

    Dates and timestamps are ISO text, maps and structs are objects whose
    values fit, arrays fit if their elements do.
    """
    kind = F.schema_of_variant(value)
    if isinstance(dt, (T.DateType, T.TimestampType)):
        text = F.try_variant_get(value, "$", "string")
        fits = (kind == "STRING") & text.rlike(DATE_TEXT if isinstance(dt, T.DateType) else TIMESTAMP_TEXT)
    elif isinstance(dt, T.BooleanType):
        fits = kind == "BOOLEAN"
    elif isinstance(dt, T.IntegralType):
        fits = kind.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$")
    elif isinstance(dt, T.NumericType):
        fits = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    elif isinstance(dt, T.ArrayType):
        fits = kind.startswith("ARRAY") & F.forall(F.try_variant_get(value, "$", "array<variant>"), lambda v: fits_type(v, dt.elementType))
    elif isinstance(dt, (T.MapType, T.StructType)):
        members = F.try_variant_get(value, "$", "map<string,variant>")
        fits = kind.startswith("OBJECT")
        if isinstance(dt, T.MapType):
            fits = fits & F.forall(F.map_values(members), lambda v: fits_type(v, dt.valueType))
        else:
            for field in dt.fields:
                fits = fits & fits_type(F.element_at(members, field.name), field.dataType)
    else:
        fits = kind == "STRING"
    return F.coalesce(value.isNull() | (kind == "VOID") | fits, F.lit(True))
