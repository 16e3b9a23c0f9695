"""Pipeline audits for missing, late, duplicate, rejected and restated data."""
