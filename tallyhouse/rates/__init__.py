"""Market rates: ingestion for traded currencies, and derived price series."""
