"""Warehouse models defined as DataFrame transformations, from staging through to the marts."""
