"""Decoding archived story fetches into the fixed story record.

The decoder follows the source client's rules: keys match the nine record
fields ignoring ASCII case, unknown keys are ignored, the last of repeated keys
wins, a missing key or JSON null leaves 0, '' or an empty list, and any value
of the wrong JSON type rejects the whole body. Decoding stays on the JVM.

Almost all bodies are written plainly: lower-case keys, strings without escapes,
whole numbers. One pattern recognises them, and ``from_json`` reads them straight into typed
columns. Only the others are parsed into one variant per field, of
which each JSON type is checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.sources.evaluate import with_evaluated

INT_FIELDS = ["descendants", "id", "score", "time"]
STRING_FIELDS = ["by", "title", "type", "url"]
FIELDS = ["by", "descendants", "id", "kids", "score", "time", "title", "type", "url"]

_SCHEMA = "array<struct<" + ", ".join(f"`{f}`: variant" for f in FIELDS) + ">>"
_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
_KEY_ALTERNATION = "|".join(FIELDS)
# A record key written with at least one upper-case letter, e.g. "Title" or "BY".
_FOLDED_KEY = '"(?=[^"]*[A-Z])(?i:' + _KEY_ALTERNATION + r')"\s*:'


_TEXT = '"[^"\\\\\\x00-\\x1f]*+"'
_OTHER_KEY = '"(?!(?i:' + _KEY_ALTERNATION + ')")[A-Za-z0-9_]++"'
#: A body that is one object of rightly typed values. It repeats nothing without bounds but single characters, as deep
#: repetition would overflow the matcher's stack.
_PLAIN_MEMBER = (
    r'[ \t\n\r]*+(?:"(?:by|title|type|url)"[ \t\n\r]*+:[ \t\n\r]*+' + _TEXT + r'|"(?:descendants|id|score|time)"[ \t\n\r]*+:[ \t\n\r]*+-?+[0-9]{1,18}+'
    r'|"kids"[ \t\n\r]*+:[ \t\n\r]*+\[[0-9,]*+\]|' + _OTHER_KEY + r"[ \t\n\r]*+:[ \t\n\r]*+(?:" + _TEXT + r"|true|false|[0-9]{1,18}+))[ \t\n\r]*+"
)
_PLAIN_BODY = r"^[ \t\n\r]*+\{" + _PLAIN_MEMBER + "(?:," + _PLAIN_MEMBER + r"){0,30}+\}[ \t\n\r]*+$"
_PLAIN_SCHEMA = "by string, descendants bigint, id bigint, kids array<bigint>, score bigint, time bigint, title string, type string, url string"


def _fold_keys(body: Column) -> Column:
    """Rewrite record keys to lower case so that exact-name parsing matches them."""
    folded = reduce(
        lambda acc, name: F.regexp_replace(acc, '(?i)"' + name + r'"(\s*):', '"' + name + '"$1:'),
        FIELDS,
        body,
    )
    return F.when(body.rlike(_FOLDED_KEY), folded).otherwise(body)


def parse_story_body(body: Column) -> Column:
    """The body parsed into one variant per record field; null unless it is a single JSON object.

    A parser stops after the first value and would miss text after it. In an
    array of the body and an object that holds the body's hash, such text breaks the array
    or puts something else second.
    """
    seal = F.concat(F.lit(',{"by":"'), F.md5(body), F.lit('"}]'))
    listed = F.from_json(F.concat(F.lit("["), _fold_keys(body), seal), _SCHEMA, _OPTIONS)
    sealed = (F.size(listed) == 2) & (F.try_variant_get(F.get(listed, 1)["by"], "$", "string") == F.md5(body))
    return F.when(sealed, F.get(listed, 0))


def _record(valid: Column, values: dict[str, Column]) -> Column:
    """The decoded columns in one struct, with defaults for missing values."""
    zero, empty = F.lit(0).cast("bigint"), F.array().cast("array<bigint>")
    defaults = {f: zero for f in INT_FIELDS} | {f: F.lit("") for f in STRING_FIELDS} | {"kids": empty}
    return F.struct(valid.alias("typed"), *[F.coalesce(values[f], defaults[f]).alias(f) for f in FIELDS])


def _checked_record(s: Column) -> Column:
    """The record from the variants of ``parse_story_body``; ``typed`` tells whether all have the right JSON types."""

    def ok(f: str, allowed: list[str]) -> Column:
        kind = F.schema_of_variant(s[f])
        return kind.isNull() | kind.isin(*allowed)

    kids = F.try_variant_get(s["kids"], "$", "array<bigint>")
    checks = [ok(f, ["BIGINT", "VOID"]) for f in INT_FIELDS] + [ok(f, ["STRING", "VOID"]) for f in STRING_FIELDS]
    checks += [ok("kids", ["ARRAY<BIGINT>", "ARRAY<VOID>", "VOID"]), ~F.coalesce(F.exists(kids, lambda x: x.isNull()), F.lit(False))]
    values = {f: F.try_variant_get(s[f], "$", "bigint") for f in INT_FIELDS} | {"kids": kids}
    values |= {f: F.try_variant_get(s[f], "$", "string") for f in STRING_FIELDS}
    return _record(reduce(lambda a, b: a & b, checks), values)


def with_decoded_story(fetches: DataFrame) -> DataFrame:
    """Add the decoded story columns, ``valid`` and ``reason`` to each fetch row."""
    body = F.col("body")
    plain = F.when(body.rlike(_PLAIN_BODY), F.from_json(body, _PLAIN_SCHEMA, _OPTIONS))
    read = with_evaluated(fetches, "_plain", plain)
    # Numbers too large for their type leave a null; the checked parse then tells what is wrong.
    whole = F.col("_plain.id").isNotNull() & (F.col("_plain.kids").isNotNull() | ~F.contains(body, F.lit('"kids"')))
    read = with_evaluated(read, "_parsed", F.when(~F.coalesce(whole, F.lit(False)), parse_story_body(body)))
    story = (
        F.when(F.coalesce(whole, F.lit(False)), _record(F.lit(True), {f: F.col(f"_plain.{f}") for f in FIELDS}))
        .when(F.col("_parsed").isNotNull(), _checked_record(F.col("_parsed")))
    )
    decoded = with_evaluated(read, "_story", story)
    s = F.col("_story")
    reason = (
        F.when(body.isNull(), F.lit("null body"))
        .when(F.btrim(body, F.lit(" \t\n\r")) == "", F.lit("empty body"))
        .when(s.isNull(), F.lit("not a JSON object"))
        .when(~s["typed"], F.lit("wrongly typed field"))
        .when(s["id"] == 0, F.lit("missing id"))
        .when(s["id"] != F.col("item_id"), F.lit("id differs from the requested id"))
    )
    columns = {"author": "by", "created_s": "time", "n_comments": "descendants", "kids": "kids", "score": "score", "title": "title", "url": "url", "type": "type"}
    named = {"reason": reason, "valid": reason.isNull()} | {name: s[field] for name, field in columns.items()}
    return decoded.withColumns(named).drop("_plain", "_parsed", "_story")
