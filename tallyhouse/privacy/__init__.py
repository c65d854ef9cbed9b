"""Pseudonymization of users who request erasure, preserving all totals."""
