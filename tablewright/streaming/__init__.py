"""Structured Streaming versions of the loads, for continuously arriving exports."""
