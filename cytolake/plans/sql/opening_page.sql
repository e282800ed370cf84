SELECT * FROM default_table WHERE "position" <= 100
