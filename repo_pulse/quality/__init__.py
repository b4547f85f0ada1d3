"""Data quality checks: declared tests, quarantine, freshness, schema drift and reconciliation."""
