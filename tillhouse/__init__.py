"""Tillhouse: Spark jobs for a retail data warehouse and its change data capture (CDC) replication."""

__version__ = "0.1.0"
