"""Parsing device time text that arrives in several formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted device-time layouts, tried in this order; the first that matches the
# whole (trimmed) text wins.  Dashes are day first, slashes month first.  The
# first three are the gateway's compact layouts; the last accepts ISO text with
# a "T" separator and an optional fraction of a second.
TIME_FORMATS = (
    "ddMM-yyyy HH:mm:ss",
    "yyyyMM-dd HH:mm:ss",
    "ddMM-yyyy",
    "MM/dd/yyyy HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "dd-MM-yyyy",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]",
)


def parse_time_text(text: Column, formats: tuple[str, ...] = TIME_FORMATS) -> Column:
    """Timestamp from text by the first matching format; null when none fits.

    Impossible dates (31-02-...), unpadded fields, time-only text and empty
    text all give null.  The result is an instant in the session time zone,
    which the jobs pin to UTC.
    """
    trimmed = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(trimmed, F.lit(f)) for f in formats])


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (the fraction is truncated)."""
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
