"""Audit, mitigate and explain bias in binary decisions, on Spark."""

__version__ = "0.1.0"
