"""Data quality audits for the source data."""
