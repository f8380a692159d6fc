"""Zone-free time arithmetic on ``timestamp_ntz`` columns, in integer milliseconds.

Every expression here is a built-in Spark function, so it stays inside whole-stage
code generation. Nothing depends on ``spark.sql.session.timeZone``: wall-clock
moments are compared with zone-free literals and differences are whole milliseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def ntz_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A constant ``timestamp_ntz`` built from wall-clock text, never through a zone."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.to_timestamp_ntz(F.lit(text))


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds from 1970-01-01 00:00 wall clock to ``ts``, rounded toward minus infinity.

    Built from the calendar day and the time-of-day fields, which Spark reads from a
    ``timestamp_ntz`` without a zone. ``timestamp_diff`` would convert through the
    session zone and shift wall-clock times that fall in a daylight-saving gap.
    """
    c = _col(ts)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(MS_PER_DAY)
        + F.hour(c).cast("long") * F.lit(3_600_000)
        + F.minute(c).cast("long") * F.lit(60_000)
        + (F.extract(F.lit("SECOND"), c) * F.lit(1000)).cast("long")
    )


def epoch_micros(ts: Column | str) -> Column:
    """Whole microseconds from 1970-01-01 00:00 wall clock to ``ts``, zone-free like :func:`epoch_millis`."""
    c = _col(ts)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(MS_PER_DAY * 1000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    )


def floor_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of ``ts``; an alias of :func:`epoch_millis`, which already floors."""
    return epoch_millis(ts)


def from_epoch_millis(ms: Column | str) -> Column:
    """The ``timestamp_ntz`` that lies ``ms`` milliseconds after 1970-01-01 00:00 wall clock.

    Zone-free: a calendar day from ``date_from_unix_date`` plus a day-time interval.
    """
    m = _col(ms)
    rem = F.pmod(m, F.lit(MS_PER_DAY))
    days = F.call_function("div", m - rem, F.lit(MS_PER_DAY))
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    secs = (rem / F.lit(1000)).cast("decimal(18,6)")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def truncate_to_millis(ts: Column | str) -> Column:
    """Drop the microseconds of a ``timestamp_ntz`` (toward the earlier millisecond)."""
    return from_epoch_millis(epoch_millis(ts))


def truncate_to_hour(ts: Column | str) -> Column:
    """The start of the wall-clock hour holding ``ts``."""
    return from_epoch_millis(floor_to_multiple(floor_millis(ts), 3_600_000))


def ms_of_day(ts: Column | str) -> Column:
    """Milliseconds since that day's midnight, 0 to 86,399,999."""
    return F.pmod(floor_millis(ts), F.lit(MS_PER_DAY))


def day_start_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of the midnight that starts the day of ``ts``."""
    ms = floor_millis(ts)
    return ms - F.pmod(ms, F.lit(MS_PER_DAY))


def trade_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock moment."""
    return F.to_date(_col(ts))


def floor_div(a: Column, b: int | Column) -> Column:
    """Integer division rounding toward minus infinity (Spark's ``div`` truncates)."""
    b_col = b if isinstance(b, Column) else F.lit(int(b))
    return F.call_function("div", a - F.pmod(a, b_col), b_col)


def floor_to_multiple(a: Column, b: int | Column) -> Column:
    """The largest multiple of ``b`` not above ``a``."""
    b_col = b if isinstance(b, Column) else F.lit(int(b))
    return a - F.pmod(a, b_col)


def hhmm_to_millis(hhmm: int) -> int:
    """Turn an ``HHmm`` integer such as 1015 into milliseconds since midnight."""
    if not isinstance(hhmm, int) or hhmm < 0:
        raise ValueError(f"time of day must be a non-negative HHmm integer, got {hhmm!r}")
    hours, minutes = divmod(hhmm, 100)
    if hours > 23 or minutes > 59:
        raise ValueError(f"time of day {hhmm:04d} is not a valid HHmm value")
    return (hours * 60 + minutes) * 60_000


def session_bounds_millis(time_from: int, time_to: int) -> tuple[int, int]:
    """Validated inclusive session bounds in milliseconds of the day."""
    lo, hi = hhmm_to_millis(time_from), hhmm_to_millis(time_to)
    if lo > hi:
        raise ValueError(f"session start {time_from:04d} is after its end {time_to:04d}")
    return lo, hi


def parse_moment17(text: Column | str) -> Column:
    """Parse ``yyyyMMddHHmmssSSS`` text into a ``timestamp_ntz``; NULL when invalid.

    The pattern form of ``to_timestamp`` cannot read 17 adjacent digits, so the
    fields are cut out and rebuilt with ``try_make_timestamp_ntz``, which rejects
    impossible dates and hours. Second 60 would roll into the next minute, so it is
    rejected explicitly.
    """
    t = _col(text)

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    secs = (F.substring(t, 13, 5).try_cast("int") / F.lit(1000)).cast("decimal(16,6)")
    built = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), secs)
    ok = t.rlike(r"^[0-9]{17}$") & (part(13, 2) <= 59)
    return F.when(ok, built)


def format_moment17(ts: Column | str) -> Column:
    """Render a ``timestamp_ntz`` as 17 digits ``yyyyMMddHHmmssSSS``, independent of zone."""
    c = _col(ts)
    ms = F.pmod(floor_millis(c), F.lit(1000))
    return F.when(
        c.isNotNull(),
        F.format_string(
            "%04d%02d%02d%02d%02d%02d%03d",
            F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), ms,
        ),
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
