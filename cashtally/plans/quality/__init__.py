"""Source data quality checks to review before relying on a reconciliation."""
