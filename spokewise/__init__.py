"""Spark jobs for ingestion, validation, reporting and machine learning on bike-share trip logs."""

__version__ = "0.1.0"
