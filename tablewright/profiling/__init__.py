"""Data profiling and schema discovery for flat tables with no documented schema."""
