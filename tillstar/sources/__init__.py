"""Readers for feeds and CSV exports, and storage for output tables."""
