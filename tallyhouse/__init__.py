"""Snapshot comparison, ticket admission and sales reporting on Apache Spark."""

__version__ = "0.1.0"
