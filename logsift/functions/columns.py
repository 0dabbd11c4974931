"""Small column helpers: errors, status classes, UTC time parts, text cleaning.

All time parts are computed from epoch seconds, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_error(status: Column | str = "status") -> Column:
    """True for client and server errors alike: any status of 400 or more."""
    return F.col(status) >= 400 if isinstance(status, str) else status >= 400


def status_class(status: Column | str = "status") -> Column:
    """First digit of the status followed by 'xx', such as '2xx' or '9xx'."""
    s = F.col(status) if isinstance(status, str) else status
    return F.concat(F.substring(s.cast("string"), 1, 1), F.lit("xx"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a timestamp."""
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def floor_to_seconds(ts: Column | str, step: int) -> Column:
    """Timestamp truncated to an aligned UTC interval of ``step`` seconds (minute=60, hour=3600)."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(step)))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    return (F.pmod(epoch_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """Minute of hour 0-59 in UTC."""
    return (F.pmod(epoch_seconds(ts), F.lit(3600)) / 60).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def clean_text(c: Column | str) -> Column:
    """Trimmed of white space and lower-cased; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col, F.lit(" \t\n\r\x0b\x0c")))


def url_path(url: Column | str = "url") -> Column:
    """The url up to, not including, its first '?' (the whole url if none)."""
    u = F.col(url) if isinstance(url, str) else url
    return F.substring_index(u, "?", 1)


def referrer_host(referrer: Column | str = "referrer") -> Column:
    """Host of a referrer: text after the first '://' up to the next '/', '?', '#' or ':'; lower-cased.

    NULL when the referrer has no '://'.
    """
    r = F.col(referrer) if isinstance(referrer, str) else referrer
    host = F.regexp_extract(r, r"(?s)^.*?://([^/?#:]*)", 1)
    return F.when(F.locate("://", r) > 0, F.lower(host))
