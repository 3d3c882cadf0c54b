"""Data quality checks for records that a migration drops, duplicates or loads without validation."""
