"""Home-loan default risk on Spark: ingestion, training, scoring, validation and monitoring."""

__version__ = "0.1.0"
