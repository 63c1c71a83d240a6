"""Structured Streaming jobs that keep clean and aggregated tables current as rows arrive."""
