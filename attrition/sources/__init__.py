"""Readers and writers: warehouse tables, cohort and score files, models."""
