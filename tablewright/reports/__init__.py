"""Sales and delivery reports over the normalized tables."""
