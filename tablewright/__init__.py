"""Turn flat, untidy spreadsheet exports into normalized tables with Spark."""

__version__ = "0.1.0"
