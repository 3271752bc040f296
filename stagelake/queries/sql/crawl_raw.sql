SELECT * FROM raw_columns
