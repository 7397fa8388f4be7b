"""Row-level and column-level data quality audits of the source data."""
