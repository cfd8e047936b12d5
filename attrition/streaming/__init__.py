"""Incremental scoring of KPI rows as they land (Structured Streaming)."""
