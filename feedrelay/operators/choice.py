"""Choosing in turn: each chooser takes its best option that no earlier chooser took.

Done one by one, this is a loop over all choosers. Here all of them claim their best
option at once and each option goes to its earliest claimant. Whoever lost an option to an
earlier chooser never gets it back, so it claims its next one in the next
round. When no claim changes, the claims are those of the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.sinks.materialize import settle


def choose_in_turn(options: DataFrame) -> DataFrame:
    """The option of each chooser that gets one: columns ``turn``, ``place`` and ``option``.

    ``options`` has these columns: the chooser's turn (any ordered value, earlier
    first), the option's place in its list, and the option. Null options can't be taken.
    """
    left = settle(options.filter(F.col("option").isNotNull()).groupBy("turn", "option").agg(F.min("place").alias("place")))
    state = None
    while True:
        claims = left.groupBy("turn").agg(F.min(F.struct("place", "option")).alias("best")).select("turn", "best.*")
        first = claims.groupBy("option").agg(F.min("turn").alias("taken_by"))
        # What an earlier chooser claims is lost for good to all later ones.
        left = settle(left.join(first, "option", "left").filter(F.col("taken_by").isNull() | (F.col("taken_by") >= F.col("turn"))).drop("taken_by"))
        before, state = state, left.count()
        if state == before:
            return left.groupBy("turn").agg(F.min(F.struct("place", "option")).alias("best")).select("turn", "best.*")
