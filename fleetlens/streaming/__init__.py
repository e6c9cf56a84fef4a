"""Structured Streaming jobs of the fleet: ingest, alert store, state, refresh."""
