"""Keys derived from request ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def post_id(request_id: Column) -> Column:
    """Post id of a request: its md5's first 15 hex digits read as a base-16 number.

    Fifteen digits are 60 bits, so the id is a positive bigint. The request id
    stays the true key; the post id only names the post.
    """
    return F.conv(F.substring(F.md5(request_id), 1, 15), 16, 10).cast("bigint")


def origin_of(request_id: Column) -> Column:
    """Part of a request id before its first ':' (the whole id when there is none)."""
    return F.substring_index(request_id, ":", 1)
