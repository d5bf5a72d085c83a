"""Ingest listing pages and raw JSON lines into typed, validated records."""
