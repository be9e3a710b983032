"""Structured Streaming and incremental jobs that keep result tables current as rows arrive."""
