"""Bronze, silver and gold models and their data quality checks."""
