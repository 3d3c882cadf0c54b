"""Proposed fixes for data quality issues in the exports: typos, duplicates, shifted lists and missing values."""
