"""Text normalisation used when descriptions are compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that a description loses at either end when it is
# stripped: every code point that Python's ``str.isspace`` accepts (Unicode
# white space plus the separators U+001C to U+001F). None lies above U+3000.
STRIP_CHARACTERS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space; inner text is kept.

    ``trim`` only removes spaces, so ``btrim`` is given the full set.
    A NULL stays NULL and an all-blank text becomes the empty string.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col,
                   F.lit(STRIP_CHARACTERS))


def blank_to_empty(col: Column | str) -> Column:
    """Stripped text with NULL read as the empty string."""
    return F.coalesce(strip_ws(col), F.lit(""))
