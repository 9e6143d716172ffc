"""Rating analytics on Spark: ingest, split, fit, tune, serve and monitor additive rating models."""

__version__ = "0.1.0"
