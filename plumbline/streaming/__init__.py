"""Structured Streaming jobs that keep audits current as rows land."""
