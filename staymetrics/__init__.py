"""Load, validate and analyse data from an apartment-booking site with Spark."""

__version__ = "0.1.0"
