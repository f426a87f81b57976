"""Data quality checks for models, load validation, and price history audits."""
