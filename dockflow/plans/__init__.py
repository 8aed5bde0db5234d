"""Jobs over a tables folder: analytics, ingest and feed services."""
