"""Source-site and destination-site links, and item references mined from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings


def item_ref(text: Column, settings: Settings = DEFAULTS) -> Column:
    """Item id of the first item link in ``text``, or null.

    The first (leftmost) match decides: its digits are read as a signed 64-bit
    integer, and an overflowing first match gives null without trying later
    links. No match or null text also gives null.
    """
    digits = F.regexp_extract(text, settings.item_link_pattern, 1)
    return digits.try_cast("bigint")


def item_link(item_id: Column, settings: Settings = DEFAULTS) -> Column:
    return F.concat(F.lit(settings.item_link_prefix), item_id.cast("string"))


def user_link(user_name: Column, settings: Settings = DEFAULTS) -> Column:
    """Author link; the name is inserted as is, without URL escaping."""
    return F.concat(F.lit(settings.user_link_prefix), user_name)


def post_link(post_id: Column, settings: Settings = DEFAULTS) -> Column:
    return F.concat(F.lit(settings.post_link_prefix), post_id.cast("string"))


def effective_url(url: Column, item_id: Column, settings: Settings = DEFAULTS) -> Column:
    """The story's own URL unless it is the empty string, else its permalink."""
    return F.when(url == F.lit(""), item_link(item_id, settings)).otherwise(url)
