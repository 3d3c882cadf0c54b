"""Column expressions that clean, compare, split and convert spreadsheet text."""
