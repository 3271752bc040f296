SELECT * EXCLUDE (raw) FROM typed_sales
