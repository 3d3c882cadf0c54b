SELECT * EXCLUDE (article) FROM facts
