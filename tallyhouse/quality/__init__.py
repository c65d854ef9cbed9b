"""Data quality: declarative checks, audits that explain failures, and source monitors."""
