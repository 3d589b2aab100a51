"""Continuously maintained versions of the staging jobs and the sales fact (Structured Streaming)."""
