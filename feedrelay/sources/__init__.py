"""Readers for the service's raw logs, with declared schemas and body decoders."""

from feedrelay.sources.tables import Tables

__all__ = ["Tables"]
