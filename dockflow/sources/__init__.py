"""Schemas, table readers and the versioned table store."""

from dockflow.sources import schemas, tables

__all__ = ["schemas", "tables"]
