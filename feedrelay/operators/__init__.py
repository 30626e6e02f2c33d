"""Table-level operators that Spark does not ship as one call.

``prefix`` computes running aggregates (counts, maxima, previous values) over
an ordered key without putting a hot key in one task. ``asof`` attaches to each
lookup the latest version at or before its time. ``routing`` decides posting
requests against the ledger and each other as a sequential loop would.
"""
