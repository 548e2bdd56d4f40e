"""Scalar column functions.

Each returns a ``Column`` built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A race start time is valid only as exactly HH:mm:ss with hour 00-23 and
# minutes and seconds 00-59.
START_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# A lap-time text is minutes, a colon, two-digit seconds, a dot and three digits.
LAP_TEXT_PATTERN = r"^([0-9]+):([0-9]{2})\.([0-9]{3})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(first: str | Column, last: str | Column) -> Column:
    """``first + ' ' + last`` exactly as given; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL, so a missing surname yields no
    half-formed name.
    """
    return F.concat(_col(first), F.lit(" "), _col(last))


def struct_field(path: str) -> Column:
    """Read a nested struct field such as ``name.forename``; NULL if the struct is NULL."""
    head, *rest = path.split(".")
    c = F.col(head)
    for part in rest:
        c = c.getField(part)
    return c


def race_start(date: str | Column, time: str | Column) -> Column:
    """Race date plus start-time text as a UTC timestamp.

    NULL, and never an error, when the time is missing or not exactly HH:mm:ss;
    texts such as ``\\N``, ``TBC``, ``14:00``, ``25:10:00`` or ``' 13:10:00'`` give
    NULL. The date may be a DATE or ``yyyy-MM-dd`` text. The value is built with
    an explicit UTC zone, so it does not depend on the session time zone.
    """
    d = _col(date).try_cast("date")
    t = _col(time)
    valid = t.rlike(START_TIME_PATTERN) & d.isNotNull()
    return F.when(
        valid,
        F.make_timestamp(
            F.year(d),
            F.month(d),
            F.dayofmonth(d),
            F.substring(t, 1, 2).cast("int"),
            F.substring(t, 4, 2).cast("int"),
            F.substring(t, 7, 2).cast("decimal(10,6)"),
            F.lit("UTC"),
        ),
    )


def ingestion_stamp(at: dt.datetime | None = None) -> Column:
    """The load time: the given instant on every row, or the query's current time."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def position_score(position: str | Column = "position", cutoff: int = 10) -> Column:
    """Uniform rescoring: ``cutoff + 1 - position`` (10 for a win down to 1 for tenth)."""
    return (F.lit(cutoff + 1) - _col(position)).cast("int")


def when_only(cond: Column, value) -> Column:
    """A conditional with no else branch: the value where ``cond`` holds, NULL otherwise."""
    return F.when(cond, value)


def lap_text_ms(text: str | Column) -> Column:
    """Milliseconds of a lap-time text such as ``1:27.452``; NULL for any other text and past the INT range."""
    t = _col(text)
    valid = t.rlike(LAP_TEXT_PATTERN)
    minutes = F.regexp_extract(t, LAP_TEXT_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(t, LAP_TEXT_PATTERN, 2).cast("int")
    millis = F.regexp_extract(t, LAP_TEXT_PATTERN, 3).cast("int")
    total = F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + millis)
    return F.when(valid, total.try_cast("int"))
