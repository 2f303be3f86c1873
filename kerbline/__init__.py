"""Road-crash analytics on Spark: cleaning, severity models and hotspot maps."""

__version__ = "0.1.0"
