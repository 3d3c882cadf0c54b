SELECT lookup_name, name AS member_name FROM members
