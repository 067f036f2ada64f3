"""Readers and writers for the logs, models and results shared between jobs."""
