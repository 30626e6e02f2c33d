"""Rising-edge alerts over the poll stream.

What must be known of an account's earlier polls (its last flag and latest time) is a
row of a table, which each micro-batch reads and replaces. Events, outbox cards and that
table change in one commit that names the batch, so a stop and restart neither alerts
again for a standing flag nor loses an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedrelay.config import DEFAULTS, Settings
from feedrelay.plans import cards
from feedrelay.plans.alerts import continued_edges
from feedrelay.sinks.commits import TableSet
from feedrelay.sinks.materialize import materialize
from feedrelay.sinks.outputs import OUTBOX
from feedrelay.sources.tables import Tables
from feedrelay.streaming.runtime import StreamRun, run_available_now


def notification_alerts(
    tables: Tables, run: StreamRun, settings: Settings = DEFAULTS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the poll log into edge events and their outbox cards; returns all events."""
    out = TableSet(tables.spark, run.out("alerts"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if out.state()["notes"].get("batch", -1) >= batch_id:
            return
        before = out.state()["tables"]
        taken, events = continued_edges(batch, out.read("accounts"), settings)
        events = materialize(events, "edge_events")
        alerts = cards.keyed_alerts(cards.alert_cards(events, settings))
        added = {"events": events, OUTBOX: alerts}
        changes = {table: [*before.get(table, []), out.write(table, rows)] for table, rows in added.items()}
        out.commit(changes | {"accounts": [out.write("accounts", taken)]}, batch=batch_id)

    run_available_now(tables.stream("status_polls", max_files_per_trigger).writeStream.foreachBatch(sink), run.checkpoint("alerts"))
    return out.read("events")
