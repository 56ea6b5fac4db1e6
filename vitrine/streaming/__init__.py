"""Incremental versions of the capture and mail jobs (Structured Streaming)."""
