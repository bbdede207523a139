"""Motor-racing results on Spark: ingest, features, finishing-position models and title odds."""

__version__ = "0.1.0"
