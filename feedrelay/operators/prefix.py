"""Running aggregates over an ordered key, split by time bucket.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key in one
task, so one hot story, URL or account becomes one straggler holding a large
share of the data. Here a monotonic bucket of the order (for example the hour
of ``ts``) splits each key into ``(key, bucket)`` groups:

1. a grouped aggregate per ``(key, bucket)`` gives each bucket's total
   (partial aggregation, so each task ships one row per group);
2. a window over the bucket totals of a key (one row per bucket, so its size
   is bounded by the time span, not by the data) gives the carry-in of all
   earlier buckets;
3. the carry becomes one extra row at the head of its ``(key, bucket)``
   group, unioned with the data rows, and a single window over
   ``(key, bucket)`` runs the aggregate through it.

The data rows are shuffled once, by ``(key, bucket)``; only the small bucket
totals take the other shuffles. Null keys form their own group like any other.

Supported aggregates are associative: ``sum``, ``max`` and ``min``. A previous
value is the ``max`` of ``struct(order..., value)`` over the earlier rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}
_BUCKET = "_pfx_bucket"
_ROW = "_pfx_row"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``name`` = ``kind``(``value``) over earlier rows."""

    name: str
    kind: str
    value: Column


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    specs: list[Running],
    include_current: bool = False,
) -> DataFrame:
    """Add one column per spec: its aggregate over the rows of the same ``keys``
    that come before (or up to, with ``include_current``) each row in ``order``.

    ``bucket`` must be non-decreasing in ``order`` within a key. A sum over no
    rows is 0; a max or min over no rows is null.
    """
    part = keys + [_BUCKET]
    staged = df.withColumns(
        {_BUCKET: bucket, _ROW: F.lit(1), **{f"_v_{s.name}": s.value for s in specs}}
    )
    totals = staged.groupBy(*part).agg(*[_AGGS[s.kind](F.col(f"_v_{s.name}")).alias(f"_t_{s.name}") for s in specs])
    carry_w = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part, F.lit(0).alias(_ROW),
        *[_AGGS[s.kind](F.col(f"_t_{s.name}")).over(carry_w).alias(f"_v_{s.name}") for s in specs],
    )
    # A key's first bucket has nothing to carry in.
    carry = carry.filter(reduce(lambda a, b: a | b, [F.col(f"_v_{s.name}").isNotNull() for s in specs]))
    both = staged.unionByName(carry, allowMissingColumns=True)
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*part).orderBy(F.col(_ROW), *order).rowsBetween(Window.unboundedPreceding, end)

    def total(s: Running) -> Column:
        value = _AGGS[s.kind](F.col(f"_v_{s.name}")).over(w)
        return F.coalesce(value, F.lit(0)) if s.kind == "sum" else value

    out = both.withColumns({s.name: total(s) for s in specs}).filter(F.col(_ROW) == 1)
    return out.drop(_BUCKET, _ROW, *[f"_v_{s.name}" for s in specs])
