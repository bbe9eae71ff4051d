"""Product, sales and stock analytics on Apache Spark, from raw feeds to dashboard tables."""

__version__ = "0.1.0"
