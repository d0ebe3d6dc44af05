"""Structured Streaming versions of the click, event and bid jobs."""
