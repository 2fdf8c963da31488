"""Sinks: writing lake tables, CSV exports and document collections."""
