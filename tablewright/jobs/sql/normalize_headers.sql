SELECT * EXCLUDE (sheet) FROM header_fields
