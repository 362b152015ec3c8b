"""Review ingestion, sentiment scoring and reporting on Apache Spark."""

__version__ = "0.1.0"
