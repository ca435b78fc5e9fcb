"""Data quality checks on the source data, for data entry staff."""
