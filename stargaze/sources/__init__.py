"""Readers and writers: landed tables, raw landing text and storage zones."""

from stargaze.sources.tables import read_table
from stargaze.sources.zones import Zones, session_workspace

__all__ = ["Zones", "read_table", "session_workspace"]
