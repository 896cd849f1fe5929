"""Zone-less time helpers.

Tick times are exchange wall-clock times held as ``timestamp_ntz``. Nothing here
goes through the session time zone: labels use microsecond arithmetic against a
fixed zone-less epoch, and date/time texts are cut from the canonical string form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted tick time text: 'yyyy-MM-dd HH:mm:ss', optionally '.' and 1 to 6 digits.
TICK_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Regular trading session of the exchange, as time of day.
SESSION_OPEN = "09:30:00"
SESSION_CLOSE = "16:00:00"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def seconds_of_day(hms: str) -> int:
    """'HH:mm:ss' -> seconds after midnight."""
    h, m, s = (int(x) for x in hms.split(":"))
    return h * 3600 + m * 60 + s


def parse_tick_time(text: Column) -> Column:
    """Strictly parse tick time text to ``timestamp_ntz``; null when not a valid time.

    The shape is checked first so that Spark's lenient cast (single-digit fields,
    ISO 'T', trimming) cannot accept other layouts; the cast then rejects
    impossible calendar dates and times such as February 30 or 24:00:00.
    """
    return F.when(text.rlike(TICK_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from the zone-less epoch to ``ts``."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def ceil_label(ts: Column, step_seconds: int) -> Column:
    """First multiple of ``step_seconds`` (from midnight) at or after ``ts``.

    A bucket labelled ``t`` therefore covers ``(t - step, t]``: right-closed and
    right-labelled.
    """
    step = step_seconds * 1_000_000
    return F.timestamp_add("MICROSECOND", F.pmod(-epoch_micros(ts), F.lit(step)), ts)


def at_time_of_day(ts: Column, hms: str) -> Column:
    """The wall-clock time ``hms`` on the date of ``ts``."""
    midnight = F.to_date(ts).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.lit(seconds_of_day(hms)), midnight)


def date_text(ts: Column) -> Column:
    """'yyyy-MM-dd' of a zone-less timestamp."""
    return F.substring(ts.cast("string"), 1, 10)


def time_text(ts: Column) -> Column:
    """'HH:mm:ss' of a zone-less timestamp; any fraction is cut off, never rounded."""
    return F.substring(ts.cast("string"), 12, 8)


def steps_between(start: Column, end: Column, step_seconds: int) -> Column:
    """Signed whole steps from ``start`` to ``end``, truncated toward zero."""
    secs = F.timestamp_diff("SECOND", start, end)
    return (secs / F.lit(step_seconds)).cast("long")


def grid(start: Column, end: Column, step_seconds: int) -> Column:
    """Array of labels from ``start`` to ``end`` inclusive, every ``step_seconds``."""
    return F.sequence(start, end, F.expr(f"INTERVAL {int(step_seconds)} SECONDS"))


def seconds_since_epoch(ts: Column) -> Column:
    """Whole seconds from the zone-less epoch to ``ts``, rounded down."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def clock_text(seconds: Column) -> Column:
    """'HH:mm:ss' of a number of seconds since midnight or since the epoch.

    The digits are looked up, which costs far less than formatting a timestamp."""
    of_day = F.pmod(seconds, F.lit(86400)).cast("int")
    hours, tens = (F.split(F.lit(",".join(f"{i:02d}{end}" for i in range(n))), ",") for n, end in ((24, ":"), (60, ":")))
    ones = F.split(F.lit(",".join(f"{i:02d}" for i in range(60))), ",")
    part = [F.get(hours, (of_day / 3600).cast("int")), F.get(tens, (of_day / 60).cast("int") % 60), F.get(ones, of_day % 60)]
    return F.concat(*part)
