WITH parsed AS (
  SELECT *,
    CASE WHEN isnan(TRY_CAST(trim(sales) AS DOUBLE)) OR isinf(TRY_CAST(trim(sales) AS DOUBLE)) THEN NULL
         ELSE TRY_CAST(trim(sales) AS DOUBLE) END AS sales_num,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS date_parsed
  FROM sales_raw),
stated AS (
  SELECT *, CASE WHEN date IS NULL OR trim(date) = '' THEN 'missing'
                 WHEN date_parsed IS NOT NULL THEN 'valid' ELSE 'invalid' END AS date_state
  FROM parsed),
keyed AS (SELECT *, row_number() OVER (PARTITION BY date, store_id, item_id, sales_num, promo, unit_price, note, source_file, loaded_at ORDER BY sales NULLS FIRST) AS copy_no FROM stated),
surv AS (SELECT * FROM keyed WHERE copy_no = 1 AND date_state <> 'invalid' AND (sales_num IS NULL OR sales_num >= 0)),
fq AS (SELECT quantile_cont(sales_num, 0.25) AS q1, quantile_cont(sales_num, 0.75) AS q3 FROM surv WHERE sales_num IS NOT NULL)
SELECT date, store_id, item_id, sales, promo, unit_price, note, source_file, loaded_at,
  CASE WHEN copy_no > 1 THEN 'duplicate_row' WHEN date_state = 'invalid' THEN 'invalid_date' WHEN sales_num IS NULL THEN 'missing_sales'
       WHEN sales_num < 0 THEN 'negative_sales' ELSE 'outlier_sales' END AS issue
FROM keyed, fq
WHERE copy_no > 1 OR date_state = 'invalid' OR sales_num IS NULL OR sales_num < 0
   OR (q3 <> q1 AND (sales_num < q1 - 1.5 * (q3 - q1) OR sales_num > q3 + 1.5 * (q3 - q1)))
