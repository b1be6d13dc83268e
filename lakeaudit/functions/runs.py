"""Run identifiers of the description sync.

A run id is ``job_`` followed by the run's start as an ISO-8601 UTC time
whose colons are written as dashes, e.g. ``job_2025-01-01T03-00-05+00-00``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_id_for(run_time: datetime) -> str:
    """The run id of a sync that starts at ``run_time`` (made UTC)."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    return "job_" + run_time.astimezone(timezone.utc).isoformat().replace(":", "-")


# date, hours, minutes, seconds, optional fraction, offset hours, offset minutes
_RUN_ID_PATTERN = (r"^job_(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})(\.\d+)?"
                   r"([+-]\d{2})-(\d{2})$")


def run_start_from_id(col: Column | str) -> Column:
    """Parse a run id back into its start timestamp (NULL when malformed)."""
    c = F.col(col) if isinstance(col, str) else col

    def part(i: int) -> Column:
        return F.regexp_extract(c, _RUN_ID_PATTERN, i)

    text = F.concat(part(1), F.lit(" "), part(2), F.lit(":"), part(3), F.lit(":"),
                    part(4), part(5), part(6), F.lit(":"), part(7))
    return F.when(c.rlike(_RUN_ID_PATTERN), F.to_timestamp(text))
