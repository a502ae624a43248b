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
distinct_rows AS (
  SELECT date, store_id, item_id, sales_num, promo, unit_price, note, source_file, loaded_at,
         any_value(date_parsed) AS date_parsed, any_value(date_state) AS date_state, count(*) AS copies
  FROM stated GROUP BY date, store_id, item_id, sales_num, promo, unit_price, note, source_file, loaded_at),
surv AS (SELECT * FROM distinct_rows WHERE date_state <> 'invalid' AND (sales_num IS NULL OR sales_num >= 0)),
fq AS (SELECT quantile_cont(sales_num, 0.25) AS q1, quantile_cont(sales_num, 0.75) AS q3 FROM surv WHERE sales_num IS NOT NULL),
counts AS (
  SELECT (SELECT sum(copies - 1) FROM distinct_rows) AS duplicate_row,
    (SELECT count(*) FROM distinct_rows WHERE date_state = 'invalid') AS invalid_date,
    (SELECT count(*) FROM surv WHERE sales_num IS NULL) AS missing_sales,
    (SELECT count(*) FROM distinct_rows WHERE date_state <> 'invalid' AND sales_num < 0) AS negative_sales,
    (SELECT count(*) FROM surv, fq WHERE q3 <> q1 AND (sales_num < q1 - 1.5 * (q3 - q1) OR sales_num > q3 + 1.5 * (q3 - q1))) AS outlier_sales,
    (SELECT count(*) FROM surv) AS cleaned_rows)
SELECT * FROM (
  SELECT 1 AS step_no, 'remove_duplicates' AS step, CAST(duplicate_row AS BIGINT) AS count, 'Removed extra copies of identical rows' AS action FROM counts
  UNION ALL SELECT 2, 'parse_and_validate_dates', invalid_date, 'Removed rows whose date is not a real yyyy-MM-dd day' FROM counts
  UNION ALL SELECT 3, 'flag_missing_sales', missing_sales, 'Flagged rows with missing or unreadable sales and kept them' FROM counts
  UNION ALL SELECT 4, 'remove_negative_sales', negative_sales, 'Removed rows with negative sales' FROM counts
  UNION ALL SELECT 5, 'flag_outliers_iqr', outlier_sales, 'Flagged sales outside the 1.5 IQR fences and kept them' FROM counts
  UNION ALL SELECT 6, 'chronological_sort', cleaned_rows, 'Sorted the cleaned rows by store, item and date' FROM counts)
