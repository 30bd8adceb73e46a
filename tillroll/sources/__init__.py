"""Readers for landing lines and warehouse tables."""
