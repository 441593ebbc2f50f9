"""Structured Streaming jobs for the live feed, notifications, incoming files and requests."""
