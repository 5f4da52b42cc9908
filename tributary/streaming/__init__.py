"""Structured Streaming versions of the loading and labelling jobs."""
