"""Iterative graph algorithms, run as repeated joins and aggregations."""
