"""Date and time expressions on zone-less timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal from ``yyyy-MM-dd HH:mm:ss`` text or a datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` as written.

    ``timestamp_diff`` goes through the session's time zone, where an hour of
    spring doesn't exist; the difference of two zone-less timestamps does not.
    """
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 as written, with no zone shift."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return elapsed_micros(ntz_literal("1970-01-01 00:00:00"), ts)


def hour_start(ts: Column | str) -> Column:
    """The full hour at or before ``ts`` as written.

    ``date_trunc`` goes through the session's time zone, which lacks an hour each spring.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    past = F.make_dt_interval(mins=F.extract(F.lit("MINUTE"), ts), secs=F.extract(F.lit("SECOND"), ts))
    return ts - past


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    ``datediff`` counts midnights and ``timestampdiff(DAY)`` truncates toward
    zero; both differ from rounding the exact elapsed time down.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = elapsed_micros(start, end)
    # floor division on longs: exact for negative spans too
    return (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)


def whole_days(start: Column | str, end: Column | str) -> Column:
    return elapsed_days(start, end).cast("long")


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "EEEE")


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
