"""Readers and writers for input feeds, daily drop files, CSV exports and warehouse tables."""
