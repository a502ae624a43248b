WITH p AS (
  SELECT *, CASE WHEN isnan(units_sold) OR isinf(units_sold) THEN NULL ELSE units_sold END AS s FROM pos_export),
d AS (SELECT DISTINCT transaction_date, location_id, product, s, region FROM p)
SELECT CAST(transaction_date AS DATE) AS date, location_id AS store_id, product AS item_id, s AS sales, region
FROM d WHERE s IS NULL OR s >= 0
