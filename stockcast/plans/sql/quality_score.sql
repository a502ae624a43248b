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
  FROM (SELECT *, NULL AS date_state FROM parsed) GROUP BY date, store_id, item_id, sales_num, promo, unit_price, note, source_file, loaded_at),
v AS (SELECT sales_num AS x FROM parsed WHERE sales_num IS NOT NULL),
qq AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
counts AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE date IS NULL OR trim(date) = '') + count(*) FILTER (WHERE store_id IS NULL)
      + count(*) FILTER (WHERE item_id IS NULL) + count(*) FILTER (WHERE sales_num IS NULL)
      + count(*) FILTER (WHERE promo IS NULL) + count(*) FILTER (WHERE unit_price IS NULL)
      + count(*) FILTER (WHERE note IS NULL) + count(*) FILTER (WHERE source_file IS NULL)
      + count(*) FILTER (WHERE loaded_at IS NULL) AS missing,
    count(*) FILTER (WHERE NOT (date IS NULL OR trim(date) = '') AND date_parsed IS NULL) AS invalid,
    count(*) FILTER (WHERE sales_num < 0) AS negatives
  FROM parsed),
ded AS (
  SELECT CAST(round_even(CAST(CAST(CAST(25 * least(missing / n, 1) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS missing_values,
    CAST(round_even(CAST(CAST(CAST(20 * least((SELECT sum(copies - 1) FROM distinct_rows) / n, 1) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS duplicate_rows,
    CAST(round_even(CAST(CAST(CAST(20 * least(invalid / n, 1) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS invalid_dates,
    CAST(round_even(CAST(CAST(CAST(20 * least(negatives / n, 1) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS negative_sales,
    CAST(round_even(CAST(CAST(CAST(15 * least((SELECT count(*) FROM v, qq WHERE q3 <> q1 AND (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) / n, 1) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS outliers
  FROM counts)
SELECT CAST(greatest(0, CAST(round_even(CAST(CAST(CAST(100 - (missing_values + duplicate_rows + invalid_dates + negative_sales + outliers) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE)) AS INTEGER) AS score,
  missing_values, duplicate_rows, invalid_dates, negative_sales, outliers FROM ded
