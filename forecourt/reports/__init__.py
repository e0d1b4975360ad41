"""Market, listing lifecycle and data quality reports."""
