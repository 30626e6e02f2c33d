"""Site constants and job parameters.

Every literal that must match the live service (link shapes, card colours,
marker texts, the curator's chat id) lives here, so that a deployment for other
sites only replaces one frozen object.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Chat user id of the curator itself; its own messages and reactions are ignored.
    curator_id: str = "1117400261459046400"
    # Source site: base URL, and the item link pattern whose group 1 is the item id.
    source_site: str = "https://news.feedsite.example"
    item_link_pattern: str = r"(?:https?://)?news\.feedsite\.example/item\?id=([0-9]+)"
    # Any link to an item, also in upper case or with other parameters first.
    mention_pattern: str = r"(?i)news\.feedsite\.example/item\?(?:[^ \t\r\n<>]*?&)??id=([0-9]+)"
    source_name: str = "Feedsite"
    source_icon: str = "https://news.feedsite.example/y18.gif"
    # Destination site: base URL, post link prefix, category and the curator's account.
    dest_site: str = "https://dest.example"
    dest_name: str = "Destination"
    dest_icon: str = "https://dest.example/favicon.png"
    dest_notify_icon: str = "https://dest.example/favicon-notify.png"
    alert_url: str = "https://dest.example/relaybot/posts"
    alert_title: str = "new notifications"
    category: str = "tech"
    relay_user: str = "relaybot"
    # Duplicate reports carry this text in their title; overrides look for it.
    report_marker: str = "dupe(s) found for"
    # The skip emoji: U+23ED U+FE0F, exactly these two code points.
    skip_emoji: str = "⏭️"
    # Card colours: 0xffc107 for posts, alerts and reports, 0xff0000 for errors.
    card_color: int = 16761095
    error_color: int = 16711680
    # Positions looked up per ranking, and the destination's title budget in UTF-8 bytes.
    front_page_size: int = 30
    title_budget_bytes: int = 80
    # Width of the time buckets that split hot keys in running aggregates and as-of lookups.
    bucket_seconds: int = 3600

    @property
    def item_link_prefix(self) -> str:
        return f"{self.source_site}/item?id="

    @property
    def user_link_prefix(self) -> str:
        return f"{self.source_site}/user?id="

    @property
    def post_link_prefix(self) -> str:
        return f"{self.dest_site}/items/"


DEFAULTS = Settings()
