"""Feed curation on Spark.

The library turns the raw logs of a ranked-feed cross-posting service into its
decisions and messages: which top stories get posted, which chat requests and
skip-emoji overrides become posts, which requests collide with the post ledger,
and which alerts and error cards go to the chat outbox. Every job is a
DataFrame-to-DataFrame function (batch) or a Structured Streaming query.
"""

from feedrelay.config import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
