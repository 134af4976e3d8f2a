"""Sales and delivery analytics for the sellers of an online marketplace, on Apache Spark."""

__version__ = "0.1.0"
