"""Structured Streaming versions of the landing, silver and merge jobs."""
