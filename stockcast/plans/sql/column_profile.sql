SELECT column_name, data_type, null_count, total_rows FROM (
  SELECT 'date' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE date IS NULL) AS null_count, count(*) AS total_rows FROM sales_raw
  UNION ALL SELECT 'store_id', 'bigint', count(*) FILTER (WHERE store_id IS NULL), count(*) FROM sales_raw
  UNION ALL SELECT 'item_id', 'bigint', count(*) FILTER (WHERE item_id IS NULL), count(*) FROM sales_raw
  UNION ALL SELECT 'sales', 'string', count(*) FILTER (WHERE sales IS NULL), count(*) FROM sales_raw
  UNION ALL SELECT 'promo', 'string', count(*) FILTER (WHERE promo IS NULL), count(*) FROM sales_raw
  UNION ALL SELECT 'unit_price', 'double', count(*) FILTER (WHERE unit_price IS NULL), count(*) FROM sales_raw
  UNION ALL SELECT 'note', 'string', count(*) FILTER (WHERE note IS NULL), count(*) FROM sales_raw
  UNION ALL SELECT 'source_file', 'string', count(*) FILTER (WHERE source_file IS NULL), count(*) FROM sales_raw
  UNION ALL SELECT 'loaded_at', 'timestamp', count(*) FILTER (WHERE loaded_at IS NULL), count(*) FROM sales_raw)
