"""Time helpers for zone-less (timestamp_ntz) event times."""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TimeLike = str | dt.datetime


def to_datetime(value: TimeLike | None) -> dt.datetime:
    """Parse 'YYYY-MM-DD HH:MM:SS[.ffffff]' text or pass a datetime through (zone dropped).

    None and 'now' read the clock, in the zone of the Spark session, at whole seconds.
    """
    if value is None or value == "now":
        zone = ZoneInfo(SparkSession.active().conf.get("spark.sql.session.timeZone"))
        return dt.datetime.now(zone).replace(tzinfo=None, microsecond=0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(value.strip())


def ntz_literal(value: TimeLike) -> Column:
    """A TIMESTAMP_NTZ literal; independent of the session and machine time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{to_datetime(value).isoformat(sep=' ')}'")


# Date and time as ISO 8601 has them, with a blank or a T between, and a zone offset or none.
TIME_PATTERN = (r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
                r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\s*\z")


def parse_time(text: Column | str) -> Column:
    """A time given as text, as a zone-less time; NULL when it is none.

    Text without an offset is taken as it stands, text with one is converted to
    UTC. The zones of the session and the machine have no part in it.
    """
    c = F.col(text) if isinstance(text, str) else text
    local, offset = (F.regexp_extract(c, TIME_PATTERN, i) for i in (1, 2))
    hours, minutes = (F.coalesce(F.substring(offset, at, 2).try_cast("int"), F.lit(0)) for at in (2, -2))
    minutes = F.when(F.length(offset) > 3, minutes).otherwise(0)
    ahead = F.when(offset.startswith("-"), -1).otherwise(1) * (hours * 60 + minutes)
    local = local.try_cast("timestamp_ntz")
    return F.when(F.length(offset) < 2, local).when((hours <= 18) & (minutes < 60), F.timestamp_add("MINUTE", -ahead, local))


def trailing_bounds(as_of: TimeLike | None, duration: dt.timedelta) -> tuple[dt.datetime, dt.datetime]:
    """The closed window [as_of - duration, as_of]."""
    end = to_datetime(as_of)
    return end - duration, end


def in_closed_range(ts: Column | str, start: TimeLike, end: TimeLike) -> Column:
    """start <= ts <= end on a timestamp_ntz column; stays pushable to Parquet."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ntz_literal(start)) & (c <= ntz_literal(end))


def floor_to(ts: Column | str, every: str) -> Column:
    """Start of the tumbling window of length ``every`` ('1 hour', '1 minute', ...) holding ts."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, every).getField("start")


def clock_hour(ts: Column | str) -> Column:
    """Start of the clock hour that holds ts. Unlike ``floor_to``, one expression can have several."""
    c = F.col(ts) if isinstance(ts, str) else ts
    since = F.timestamp_diff("MICROSECOND", ntz_literal("1970-01-01 00:00:00"), c)
    return F.timestamp_add("MICROSECOND", -F.pmod(since, F.lit(3_600_000_000)), c)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds with microsecond precision, for timestamp_ntz columns."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def view_name(meter: str, start: str, end: str) -> str:
    """'VmTable_<meter>_<start>_to_<end>' with '-', ':', '.' and blanks in the times turned into '_'."""
    def clean(text: str) -> str:
        return re.sub(r"[-:. ]", "_", text)
    return f"VmTable_{meter}_{clean(start)}_to_{clean(end)}"


def days_covering(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """Every calendar day that [start, end] touches, in order."""
    day, last = start.date(), end.date()
    out = []
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=1)
    return out
