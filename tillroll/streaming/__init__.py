"""Structured Streaming versions of the landing load."""
