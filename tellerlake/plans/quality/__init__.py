"""Data-quality checks on the published datasets."""
