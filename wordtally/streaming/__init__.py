"""Structured Streaming forms of the jobs: running totals, windows, alerts, stores."""
