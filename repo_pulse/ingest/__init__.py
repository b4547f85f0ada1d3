"""Ingestion of landed pages into the append-only raw tables, and maintenance of those tables."""
