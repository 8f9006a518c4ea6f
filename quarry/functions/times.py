"""Time texts and packed dates as column expressions (JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A good time text: exactly "yyyy-MM-dd HH:mm:ss", optionally a dot and one to three digits.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"


# Characters of a time's text that a grain keeps, and what completes them.
GRAINS = {"second": (19, ""), "minute": (16, ":00"), "hour": (13, ":00:00"), "day": (10, " 00:00:00")}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(c: Column | str) -> Column:
    """Timestamp without time zone for a good time text naming a real instant, else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def is_good_time_text(c: Column | str) -> Column:
    """True when ``parse_time_text`` yields a timestamp; never NULL."""
    return parse_time_text(c).isNotNull()


def packed_date(c: Column | str) -> Column:
    """Date from a ``dMMyyyy`` integer (7 or 8 digits), zero-padded on the left to ``ddMMyyyy``.

    Impossible dates, NULL and values that do not fit eight digits give NULL.
    """
    text = _col(c).cast("string")
    return F.when(F.length(text) <= 8, F.try_to_date(F.lpad(text, 8, "0"), "ddMMyyyy"))


def parse_date(c: Column | str, fmt: str = "MM/dd/yyyy") -> Column:
    """Text to date with a pattern; unparsable text gives NULL."""
    return F.try_to_date(_col(c), fmt)


def truncate_time(c: Column | str, grain: str) -> Column:
    """Cut a timestamp to a grain ('second', 'minute', 'hour', 'day'), keeping it without time zone."""
    kept, rest = GRAINS[grain]
    return F.concat(F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, kept), F.lit(rest)).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one time without time zone to another, whatever the session's time zone."""
    return ((_col(end) - _col(start)).cast("decimal(20,6)") * 1_000_000).cast("bigint")
