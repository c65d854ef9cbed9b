"""Readers for upstream data: typed tables, CSV exports, rate files and market responses."""
