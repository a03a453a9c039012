"""Timestamp parsing and calendar parts, all on zone-less (NTZ) values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text form of source times: no fraction, no zone, space-separated.
STRICT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# ISO form of feed times: date, 'T' or blank, time, optional fraction.
ISO_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_ts_strict(text: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm:ss` exactly; any other text, a fraction included, gives NULL."""
    t = _c(text)
    return F.when(t.rlike(STRICT_TS_PATTERN), t.try_cast("timestamp_ntz"))


def parse_ts_iso(text: Column | str) -> Column:
    """ISO time text with an optional fraction, kept; anything else gives NULL."""
    t = _c(text)
    return F.when(t.rlike(ISO_TS_PATTERN), t.try_cast("timestamp_ntz"))


def cut_to_seconds(ts: Column | str) -> Column:
    """Drop the fraction of an NTZ timestamp, staying NTZ."""
    t = _c(ts)
    return F.date_format(t, "yyyy-MM-dd HH:mm:ss").try_cast("timestamp_ntz")


def ntz(value: dt.datetime) -> Column:
    """An NTZ literal (Python datetimes would otherwise become zoned timestamps)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """year, month, day, time (`HH:mm:ss` text) and date of a timestamp."""
    t = _c(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "time": F.date_format(t, "HH:mm:ss"),
        "date": F.to_date(t),
    }


def year_month(ts: Column | str) -> Column:
    """Month of a time or date as the number yyyymm; 0 for NULL."""
    t = _c(ts)
    return F.coalesce(F.year(t) * 100 + F.month(t), F.lit(0)).cast("int")


def parse_cursor_ts(text: str) -> dt.datetime:
    """Inverse of `format_cursor_ts`, with or without a fraction."""
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a cursor time: {text!r}")


def format_cursor_ts(value: dt.datetime) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


# Hash buckets for document ids that do not carry a creation time.
OTHER_ID_BUCKETS = 64


def object_id_period(key: str | Column, days: int) -> Column:
    """Creation period (`days` wide) of a document id, for laying a document table out by age.

    A 24-hex ObjectId starts with its creation time in seconds, so the period
    counts `days`-wide UTC periods since 1970 (independent of the session time
    zone). Updates follow creation closely, so a batch of recent changes touches
    few periods. Any other id goes to one of `OTHER_ID_BUCKETS` negative hash
    buckets. A pure function of the id: one id always lands in the same bucket.
    """
    k = F.col(key) if isinstance(key, str) else key
    seconds = F.conv(F.substring(k, 1, 8), 16, 10).cast("long")
    period = F.floor(seconds / F.lit(86400 * days)).cast("int")
    other = (F.lit(-1) - F.pmod(F.xxhash64(k), F.lit(OTHER_ID_BUCKETS))).cast("int")
    return F.when(k.rlike("^[0-9a-fA-F]{24}$"), period).otherwise(other)
