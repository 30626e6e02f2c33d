"""Fitting titles into a byte budget without splitting a character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UTF-8 code point is at most this many bytes long.
_MAX_CODE_POINT_BYTES = 4


def fit_title(title: Column, budget: int = 80) -> Column:
    """Longest prefix of ``title`` whose UTF-8 encoding fits in ``budget`` bytes.

    The cut lands on a code point boundary: among the byte prefixes of length
    budget, budget-1, ... budget-3 the longest one that is valid UTF-8 is kept,
    since one of any four consecutive cuts falls between code points. Nothing
    is trimmed and no ellipsis is added.
    """
    raw = title.cast("binary")
    cuts = [
        F.try_validate_utf8(F.substring(raw, 1, n).cast("string"))
        for n in range(budget, max(budget - _MAX_CODE_POINT_BYTES, -1), -1)
    ]
    return F.when(F.octet_length(title) <= budget, title).otherwise(F.coalesce(*cuts))
