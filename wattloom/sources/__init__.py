"""Readers and writers for typed tables, CSV exports, JSON documents and incremental tables."""
