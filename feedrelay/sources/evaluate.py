"""Evaluating an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_evaluated(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, computed once per row.

    Filters on values derived from a parse are pushed below the projection
    that defines them, and each reference then becomes its own copy of the
    parse. A one-element ``inline`` generator produces the value as a fresh
    attribute, which later filters and projections reference instead.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
