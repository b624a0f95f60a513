"""Strict parsing of zone-less trip timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.columns import as_column

# Trip times are written as yyyy-MM-dd HH:mm:ss, exactly.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_time_text(text) -> Column:
    """The zone-less timestamp written by `text` when it has exactly the form
    yyyy-MM-dd HH:mm:ss and names a real calendar time; otherwise NULL.

    The fields are read by position and assembled with make_timestamp_ntz,
    so no session time zone or daylight-saving rule is involved, and
    impossible dates such as 2024-02-30 or hour 24 give NULL.
    """
    if isinstance(text, str):
        # One SQL expression: a single call into the JVM.
        c = f"`{text}`"

        def sql_part(start: int, length: int, kind: str = "INT") -> str:
            return f"CAST(substring({c}, {start}, {length}) AS {kind})"

        pattern = TIME_TEXT_PATTERN.replace("\\", "\\\\")
        return F.expr(
            f"CASE WHEN {c} RLIKE '{pattern}' AND {sql_part(18, 2)} < 60 THEN try_make_timestamp_ntz("
            f"{sql_part(1, 4)}, {sql_part(6, 2)}, {sql_part(9, 2)}, {sql_part(12, 2)}, {sql_part(15, 2)}, "
            f"{sql_part(18, 2, 'DECIMAL(8,6)')}) END"
        )
    t = as_column(text)

    def part(start: int, length: int, kind: str = "int") -> Column:
        return F.substring(t, start, length).cast(kind)

    return F.when(
        t.rlike(TIME_TEXT_PATTERN) & (part(18, 2) < 60),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2, "decimal(8,6)")
        ),
    )


def seconds_between(start, end) -> Column:
    """Whole seconds from `start` to `end`, two zone-less timestamps, as
    written. Their difference is an interval, so that no session time zone or
    daylight-saving rule comes in."""
    return (as_column(end) - as_column(start)).cast("interval second").cast("long")
