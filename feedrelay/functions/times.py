"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def _floor_to(ts: Column, unit_us: int) -> Column:
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(unit_us))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return F.timestamp_micros(_floor_to(ts, _HOUR_US))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of ``ts`` as a date."""
    return F.date_from_unix_date((_floor_to(ts, _DAY_US) / F.lit(_DAY_US)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of ``ts``."""
    return F.trunc(utc_day(ts), "MM")


def epoch_seconds(ts: Column) -> Column:
    """Whole Unix seconds of ``ts``, rounded down."""
    return (_floor_to(ts, 1_000_000) / F.lit(1_000_000)).cast("bigint")


def utc_format(ts: Column, pattern: str) -> Column:
    """Format ``ts`` as wall-clock UTC text.

    ``pattern`` may hold yyyy, MM, dd, HH, mm, ss, SSS, SSSSSS and text in
    single quotes. Formatting from the parts keeps the session's zone, and the
    hours its clock skips or repeats, out of the result.
    """
    micros, day = F.unix_micros(ts), utc_day(ts)
    parts = {
        "yyyy": F.year(day),
        "MM": F.month(day),
        "dd": F.day(day),
        "HH": F.pmod(F.floor(micros / F.lit(_HOUR_US)), F.lit(24)),
        "mm": F.floor(F.pmod(micros, F.lit(_HOUR_US)) / F.lit(60_000_000)),
        "ss": F.floor(F.pmod(micros, F.lit(60_000_000)) / F.lit(1_000_000)),
        "SSS": F.floor(F.pmod(micros, F.lit(1_000_000)) / F.lit(1_000)),
        "SSSSSS": F.pmod(micros, F.lit(1_000_000)),
    }
    texts = []
    for token in re.findall(r"'[^']*'|[A-Za-z]+|[^A-Za-z']+", pattern):
        if token in parts:
            texts.append(F.lpad(parts[token].cast("string"), len(token), "0"))
        elif token[0].isalpha():
            raise ValueError(f"unknown part of a time pattern: {token}")
        else:
            texts.append(F.lit(token.strip("'")))
    return F.concat(*texts)


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Index of the ``width_seconds`` bucket holding ``ts``; monotonic in ``ts``."""
    width = width_seconds * 1_000_000
    return (_floor_to(ts, width) / F.lit(width)).cast("bigint")
