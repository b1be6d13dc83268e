"""Reading tables by name from the session catalog or from lake roots.

An environment is either the session catalog or a lake root, a folder
holding one Parquet dataset per table (``<root>/<name>.parquet`` or
``<root>/<name>/``). A table is named ``[env.]name``; without an env
prefix, the default environment is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class TableNotFoundError(LookupError):
    """A table name that exists in no environment."""


def table_path(root: str, name: str) -> str:
    """The Parquet location of table ``name`` under lake root ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _read_parquet(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    for path in (table_path(root, name), f"{root.rstrip('/')}/{name}"):
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
    return None


def read_table(spark: SparkSession, name: str, env: str | None = None,
               lakes: Mapping[str, str] | None = None) -> DataFrame:
    """Scan a table by qualified name, returning its rows unchanged.

    ``lakes`` maps environment names to lake roots. ``name`` may carry an
    environment prefix (``prod.orders``); otherwise ``env`` is used, and
    with neither every root is tried in order. Without ``lakes`` the name
    is looked up in the session catalog. A name found nowhere raises
    :class:`TableNotFoundError`.
    """
    if lakes:
        head, _, rest = name.partition(".")
        if rest and head in lakes:
            roots = [lakes[head]]
            name = rest
        elif env is not None:
            if env not in lakes:
                raise TableNotFoundError(f"unknown environment {env!r}")
            roots = [lakes[env]]
        else:
            roots = list(lakes.values())
        for root in roots:
            df = _read_parquet(spark, root, name)
            if df is not None:
                return df
        raise TableNotFoundError(f"table {name!r} not found in {', '.join(roots)}")
    qualified = f"{env}.{name}" if env and "." not in name else name
    try:
        return spark.table(qualified)
    except AnalysisException as exc:
        raise TableNotFoundError(f"table {qualified!r} not found") from exc


class Lake:
    """The tables of one lake root, read lazily by name.

    A lake's timestamps are UTC, so the session's time zone is set to it.
    """

    def __init__(self, spark: SparkSession, root: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        df = _read_parquet(self.spark, self.root, name)
        if df is None:
            raise TableNotFoundError(f"table {name!r} not found in {self.root}")
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
