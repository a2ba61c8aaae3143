"""Incremental versions of the landing and attribution jobs."""
