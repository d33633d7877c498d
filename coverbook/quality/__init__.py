"""Data quality checks and audits that report bad input data so it is not loaded unnoticed."""
