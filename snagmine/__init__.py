"""Mine a bug tracker with Spark: technical vocabulary, topics, clusters and live classification."""

__version__ = "0.1.0"
