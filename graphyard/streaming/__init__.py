"""Structured Streaming jobs that keep the ingested tables current as line files arrive."""
