"""Hashes of values, and digests of multisets that can be summed up in any order and in parts.

Each value becomes a few large numbers taken from its SHA-256 digest. Their
sums over a multiset do not depend on the order of the values, can be combined
from partial sums, and count repeats. Two different multisets have equal sums
with a chance of about 1 in 2**180.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.functions.equality import JSON_OPTIONS, comparable

# 15 hexadecimal digits are 60 bits, which a bigint holds.
_DIGITS, _PARTS = 15, 3


def value_hash(column: str, dt: T.DataType, salt: int = 0) -> Column:
    """A 64-bit hash of a column's value that equal values share, as record comparison has it.

    Spark's own hash skips NULLs, so NULL, an empty array and one that holds
    a NULL would be equal. Nested values are therefore hashed as text.
    """
    value = comparable(F.col(column), dt)
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        value = F.to_json(F.struct(value.alias("v")), JSON_OPTIONS)
    return F.xxhash64(F.lit(salt), value)


def digest(*values: Column | str) -> Column:
    """One 32-byte digest of several values, NULLs and the places of the values included."""
    named = [(F.col(v) if isinstance(v, str) else v).alias(f"v{i}") for i, v in enumerate(values)]
    return F.unhex(F.sha2(F.to_json(F.struct(*named), JSON_OPTIONS), 256))


def digest_sums(value: Column, sign: Column | None = None) -> dict[str, Column]:
    """Aggregates that identify the multiset of a binary ``digest``; ``sign`` -1 takes values away.

    With both signs, all sums are 0 if the added and the taken values are equal.
    """
    text = F.hex(value)
    sums = {}
    for i in range(_PARTS):
        number = F.conv(F.substring(text, 1 + i * _DIGITS, _DIGITS), 16, 10).cast("decimal(28,0)")
        sums[f"digest_{i}"] = F.sum(number if sign is None else F.when(sign > 0, number).otherwise(-number))
    return sums
