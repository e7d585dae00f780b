"""Readers and writers at the edges of the library."""

from pedalytics.sources.tables import RawTables

__all__ = ["RawTables"]
