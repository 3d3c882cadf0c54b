"""Data sources and sinks: CSV exports, staging, the warehouse and databases."""
