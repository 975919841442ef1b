"""Spark jobs for ingestion, data quality checks, analytics and machine learning on Q&A site data dumps."""

__version__ = "0.1.0"
