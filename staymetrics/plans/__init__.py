"""Nightly batch pipeline: extract, raw layer, curated layer, metrics and archive."""
