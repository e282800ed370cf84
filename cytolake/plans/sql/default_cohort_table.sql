SELECT * EXCLUDE ("position") FROM default_table
