"""Decoding landed rankings: JSON arrays of story ids, best first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.sources.evaluate import with_evaluated

# schema_of_variant names of the bodies that decode: an array of 64-bit
# integers, the empty array, and the JSON literal null (no ids).
_VALID_SHAPES = ["ARRAY<BIGINT>", "ARRAY<VOID>", "VOID"]


def snapshot_body_check(body: Column, parsed: Column) -> tuple[Column, Column, Column]:
    """(valid, reason, ids) for a ranking body and its ``try_parse_json`` variant.

    A body decodes when it is a JSON array whose elements are all JSON integers
    in the signed 64-bit range, or the literal null. Fractions, exponents,
    quoted numbers, nested values, null elements, truncated text, empty and SQL
    null bodies do not. ``ids`` is the decoded array ([] for null), null when
    invalid.
    """
    shape = F.schema_of_variant(parsed)
    arr = F.try_variant_get(parsed, "$", "array<bigint>")
    null_element = F.coalesce(F.exists(arr, lambda x: x.isNull()), F.lit(False))
    text = F.btrim(body, F.lit(" \t\n\r"))
    # The parser stops after the first value: only an array's own bracket may end the text.
    whole = (text == "null") | (F.instr(text, "]") == F.char_length(text))
    reason = (
        F.when(body.isNull(), F.lit("null body"))
        .when(parsed.isNull(), F.lit("not JSON"))
        .when(shape.isin(*_VALID_SHAPES) & ~whole, F.lit("text after the value"))
        .when(~shape.isin(*_VALID_SHAPES), F.lit("not an array of 64-bit integers"))
        .when(null_element, F.lit("null element"))
    )
    valid = reason.isNull()
    ids = F.when(valid, _ids_or_empty(parsed))
    return valid, reason, ids


def _ids_or_empty(parsed: Column) -> Column:
    return F.coalesce(F.try_variant_get(parsed, "$", "array<bigint>"), F.array().cast("array<bigint>"))


def with_decoded_body(snapshots: DataFrame) -> DataFrame:
    """Add ``valid``, ``reason`` and ``ids`` columns decoded from ``body``."""
    parsed = with_evaluated(snapshots, "_parsed", F.try_parse_json(F.col("body")))
    _, reason, _ = snapshot_body_check(F.col("body"), F.col("_parsed"))
    checked = with_evaluated(parsed, "reason", reason)
    valid = F.col("reason").isNull()
    ids = F.when(valid, _ids_or_empty(F.col("_parsed")))
    return checked.withColumns({"valid": valid, "ids": ids}).drop("_parsed")


def one_body_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per (feed_id, snapshot_ts): the greatest body, null lowest.

    Identical copies collapse, and distinct bodies landed for the same ranking
    resolve to one deterministic choice. Partial aggregation keeps the shuffle
    to one row per ranking per task.
    """
    return snapshots.groupBy("feed_id", "snapshot_ts").agg(F.max("body").alias("body"))
