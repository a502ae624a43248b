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
  FROM parsed)
SELECT count(*) FILTER (WHERE date_state = 'invalid') AS invalid_dates, min(date_parsed) AS date_start, max(date_parsed) AS date_end FROM stated
