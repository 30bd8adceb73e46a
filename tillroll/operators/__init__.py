"""Reusable relational steps and sinks over DataFrames."""
