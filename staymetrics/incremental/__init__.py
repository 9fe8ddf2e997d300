"""Idempotent jobs that incrementally update stored tables from feeds."""
