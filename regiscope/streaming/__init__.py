"""Structured Streaming versions of the merge and of the department counts."""
