"""Signalling KPIs and radio coverage analysis for LTE networks, on Apache Spark."""

__version__ = "0.1.0"
