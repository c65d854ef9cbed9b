"""Tallyhouse: the analytics warehouse of a crypto exchange, built on PySpark."""
