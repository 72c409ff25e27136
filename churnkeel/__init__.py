"""Spark jobs for data quality, drift detection, training, scoring and monitoring of a churn model."""

__version__ = "0.1.0"
