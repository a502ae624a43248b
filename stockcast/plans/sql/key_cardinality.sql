SELECT count(DISTINCT store_id) AS unique_stores, count(DISTINCT item_id) AS unique_products FROM sales_raw
