WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS date,
    store_id, item_id, TRY_CAST(trim(sales) AS DOUBLE) AS number, loaded_at
  FROM sales_raw),
figures AS (
  SELECT date, store_id, item_id, CASE WHEN isfinite(number) THEN number END AS sales, loaded_at FROM parsed
  WHERE date IS NOT NULL AND store_id IS NOT NULL AND item_id IS NOT NULL)
SELECT date, store_id, item_id, sales, loaded_at FROM figures WHERE sales IS NULL OR sales >= 0
QUALIFY row_number() OVER (PARTITION BY date, store_id, item_id ORDER BY sales IS NULL, loaded_at DESC, sales DESC) = 1
