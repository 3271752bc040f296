SELECT DISTINCT * EXCLUDE (raw) FROM typed_sales
