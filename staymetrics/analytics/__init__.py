"""Business metrics and reports over the curated tables."""
