"""Reports for finance, compliance and product teams, computed from the staging tables and the fact table."""
