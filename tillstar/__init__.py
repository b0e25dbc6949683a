"""Tillstar builds a validated star schema and reports from a retail chain's raw exports."""

__version__ = "0.1.0"
