"""Profiling, repair and validation of the delivered tables."""
