"""Structured Streaming jobs that incrementally update raw tables, staging tables and marts.

No job uses an event-time watermark, because loads can arrive months late and clocks can run years
ahead, so rows are never dropped based on event time. Results match the batch models regardless
of micro-batch boundaries, replays and restarts.
"""
