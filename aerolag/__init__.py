"""Flight-delay data jobs on Apache Spark: ingest, features, models, scoring and serving."""

__version__ = "0.1.0"
