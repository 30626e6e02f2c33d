"""As-of lookup: the latest version of a key at or before each lookup time.

Versions and lookups are unioned and scanned in time order per key with a
running ``max`` of the version record (see ``feedrelay.operators.prefix``), so
the work is one sort of both inputs: no pairs of lookups and versions are ever
formed, and a hot key is split across time buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.functions.times import time_bucket
from feedrelay.operators.prefix import Running, running

_T = "_asof_t"
_KIND = "_asof_kind"
_V = "_asof_version"


def asof_join(
    lookups: DataFrame,
    lookup_ts: str,
    versions: DataFrame,
    version_ts: str,
    key: str,
    version_order: list[str],
    version_payload: list[str],
    bucket_seconds: int,
    out: str = "version",
) -> DataFrame:
    """Add struct column ``out``: the version of ``key`` as of ``lookup_ts``.

    The chosen version is the one with the greatest ``version_ts`` at or before
    the lookup time; ties go to the greatest ``version_order`` columns. The
    struct holds ``version_ts``, the order columns and the payload columns; it
    is null when the key has no version by then. Every lookup row is kept.
    """
    fields = [version_ts] + [c for c in version_order if c != version_ts] + [
        c for c in version_payload if c not in version_order and c != version_ts
    ]
    record = F.struct(*[F.col(c) for c in fields])
    v = versions.select(
        F.col(key), F.col(version_ts).alias(_T), F.lit(0).alias(_KIND), record.alias(_V)
    )
    record_type = v.schema[_V].dataType
    lk = lookups.withColumns(
        {_T: F.col(lookup_ts), _KIND: F.lit(1), _V: F.lit(None).cast(record_type)}
    )
    both = lk.unionByName(v, allowMissingColumns=True)
    scanned = running(
        both,
        keys=[key],
        order=[F.col(_T), F.col(_KIND)],
        bucket=time_bucket(F.col(_T), bucket_seconds),
        specs=[Running(out, "max", F.col(_V))],
        include_current=True,
    )
    return scanned.filter(F.col(_KIND) == 1).drop(_T, _KIND, _V)


def version_columns(df: DataFrame, struct_col: str, columns: list[str]) -> list[Column]:
    """Columns of a version struct, named as in the version table."""
    return [F.col(f"{struct_col}.{c}").alias(c) for c in columns]
