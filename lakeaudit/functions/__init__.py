"""Column expressions shared by the operators."""

from lakeaudit.functions.text import STRIP_CHARACTERS, strip_ws, blank_to_empty
from lakeaudit.functions.runs import run_id_for, run_start_from_id
from lakeaudit.functions.equality import (
    comparable, row_struct, row_signatures, null_safe_equal,
)

__all__ = [
    "STRIP_CHARACTERS", "strip_ws", "blank_to_empty", "run_id_for",
    "run_start_from_id", "comparable", "row_struct", "row_signatures",
    "null_safe_equal",
]
