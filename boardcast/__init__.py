"""Delivery analytics and delay forecasts for Kanban boards, on Apache Spark."""

__version__ = "0.1.0"
