"""Word frequency, co-occurrence and passenger statistics on Apache Spark."""

__version__ = "0.1.0"
