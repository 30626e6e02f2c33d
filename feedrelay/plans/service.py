"""One dataset's plans wired together.

``Service`` builds each intermediate table lazily and at most once per
instance, so a job that needs the gate, the request lookups and the ledger
gets one plan in which shared parts appear once (Spark reuses their shuffles).
Nothing is collected; every property is a DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.config import DEFAULTS, Settings
from feedrelay.plans import commands, curation, ingest, publishing
from feedrelay.sinks.materialize import materialize
from feedrelay.sinks.story_store import StoryStore
from feedrelay.sources.tables import Tables

_KIND = "_lookup_kind"


class Service:
    """Lazily built tables of one dataset.

    The decoded archive, the looked-up requests and the decisions are
    materialised (``feedrelay.sinks.materialize``) when first used, because
    several downstream plans read each of them.
    """

    def __init__(self, tables: Tables, settings: Settings = DEFAULTS, materialized: bool = True, stories: StoryStore | None = None):
        """``stories``: a store of the archive to look stories up in, instead of decoding their fetches."""
        self.tables = tables
        self.settings = settings
        self.materialized = materialized
        self.stories = stories

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.materialized else df

    # Raw logs ------------------------------------------------------------
    @cached_property
    def feed_snapshots(self) -> DataFrame:
        return self.tables.feed_snapshots()

    @cached_property
    def story_fetches(self) -> DataFrame:
        return self.tables.story_fetches()

    @cached_property
    def posted_links(self) -> DataFrame:
        return self.tables.posted_links()

    @cached_property
    def chat_messages(self) -> DataFrame:
        return self.tables.chat_messages()

    @cached_property
    def chat_reactions(self) -> DataFrame:
        return self.tables.chat_reactions()

    @cached_property
    def status_polls(self) -> DataFrame:
        return self.tables.status_polls()

    # Decoded tables --------------------------------------------------------
    @cached_property
    def versions(self) -> DataFrame:
        return self._keep(ingest.story_versions(self.story_fetches), "story_versions")

    def versions_for(self, lookups: DataFrame) -> DataFrame:
        """The versions of the stories that ``lookups`` name, and no others."""
        if self.stories is not None:
            return self.stories.versions(lookups)
        return ingest.versions_to_look_up(self.story_fetches, lookups)

    @cached_property
    def ranked(self) -> DataFrame:
        return ingest.snapshot_ingest(self.feed_snapshots)

    @cached_property
    def messages(self) -> DataFrame:
        return ingest.flatten_messages(self.chat_messages, self.settings)

    @cached_property
    def reactions(self) -> DataFrame:
        return ingest.distinct_reactions(self.chat_reactions)

    # Curation --------------------------------------------------------------
    @cached_property
    def sample(self) -> DataFrame:
        return curation.hourly_sample(self.feed_snapshots)

    @cached_property
    def decoded_sample(self) -> DataFrame:
        return curation.decoded_sample(self.sample)

    @cached_property
    def front_lookups(self) -> DataFrame:
        return curation.front_page_lookups(self.decoded_sample, self.settings)

    @cached_property
    def front_looked_up(self) -> DataFrame:
        """Front pages looked up on their own (when chat requests are not needed)."""
        versions = self.versions_for(self.front_lookups)
        looked = curation.lookup_versions(self.front_lookups, "snapshot_ts", versions, self.settings)
        return self._keep(looked, "front_looked_up")

    def _gate(self, looked: DataFrame) -> DataFrame:
        return curation.gate(looked)

    @cached_property
    def gated(self) -> DataFrame:
        return self._gate(self.front_looked_up)

    @cached_property
    def scheduled(self) -> DataFrame:
        picked = curation.curated(self.gated)
        return publishing.with_request_story(curation.scheduled_requests(picked), self.settings)

    # Commands ----------------------------------------------------------------
    @cached_property
    def manual(self) -> DataFrame:
        return commands.manual_requests(self.messages)

    @cached_property
    def override_targets(self) -> DataFrame:
        qualifying = commands.qualifying_reactions(self.reactions, self.settings)
        return commands.override_targets(qualifying, self.messages)

    @cached_property
    def overrides(self) -> DataFrame:
        return commands.override_requests(self.override_targets)

    @cached_property
    def chat_requests(self) -> DataFrame:
        return commands.request_rows(self.manual, self.overrides)

    @cached_property
    def chat_looked_up(self) -> DataFrame:
        """Chat requests looked up on their own (when front pages are not needed)."""
        versions = self.versions_for(self.chat_requests)
        looked = publishing.look_up_requests(self.chat_requests, versions, self.settings)
        return self._keep(looked, "chat_looked_up")

    # All origins with one shared as-of pass ------------------------------------
    @cached_property
    def _looked_up_together(self) -> DataFrame:
        front = self.front_lookups.withColumns({"_t": F.col("snapshot_ts"), _KIND: F.lit("front")})
        chat = self.chat_requests.withColumns({"_t": F.col("ts"), _KIND: F.lit("chat")})
        both = front.unionByName(chat, allowMissingColumns=True)
        return self._keep(curation.lookup_versions(both, "_t", self.versions_for(both), self.settings), "looked_up")

    @cached_property
    def front_shared(self) -> DataFrame:
        return self._looked_up_together.filter(F.col(_KIND) == "front").select(
            "feed_id", "hour_start", "snapshot_ts", "pos", "item_id", "version"
        )

    @cached_property
    def gated_shared(self) -> DataFrame:
        return self._gate(self.front_shared)

    @cached_property
    def scheduled_shared(self) -> DataFrame:
        picked = curation.curated(self.gated_shared)
        return publishing.with_request_story(curation.scheduled_requests(picked), self.settings)

    @cached_property
    def chat_shared(self) -> DataFrame:
        chat = self._looked_up_together.filter(F.col(_KIND) == "chat").select(
            "request_id", "origin", "ts", "item_id", "skip_dupes", "version"
        )
        return publishing.with_request_story(chat, self.settings)

    @cached_property
    def all_looked_up(self) -> DataFrame:
        cols = ["request_id", "origin", "ts", "item_id", "skip_dupes", "version", "found", "url", "title"]
        return self.scheduled_shared.select(*cols).unionByName(self.chat_shared.select(*cols))

    # Decisions -------------------------------------------------------------------
    @cached_property
    def decided_all(self) -> DataFrame:
        return self._keep(publishing.route(self.all_looked_up, self.posted_links, self.settings), "decided_all")

    @cached_property
    def decided_scheduled(self) -> DataFrame:
        return self._keep(publishing.route(self.scheduled, self.posted_links, self.settings), "decided_scheduled")

    @cached_property
    def decided_overrides(self) -> DataFrame:
        """Override requests on their own: each is posted, unless its story can't be looked up."""
        reqs = commands.as_requests(self.overrides, "override", True)
        looked = publishing.look_up_requests(reqs, self.versions_for(reqs), self.settings)
        return self._keep(publishing.route(looked, self.posted_links, self.settings), "decided_overrides")

    @cached_property
    def decided_manual(self) -> DataFrame:
        manual = self.chat_looked_up.filter(F.col("origin") == "manual")
        return self._keep(publishing.route(manual, self.posted_links, self.settings), "decided_manual")
