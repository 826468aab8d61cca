"""Spark jobs that clean, summarize and model archives of traffic-jam snapshots."""

__version__ = "0.1.0"
