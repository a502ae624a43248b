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
cleaned AS (
  SELECT date_parsed AS date, store_id, item_id, sales_num AS sales, promo, unit_price, note, source_file, loaded_at
  FROM distinct_rows WHERE date_state <> 'invalid' AND (sales_num IS NULL OR sales_num >= 0)),
panel AS (
  SELECT store_id, item_id, date, sales FROM cleaned
  WHERE date IS NOT NULL AND store_id IS NOT NULL AND item_id IS NOT NULL)
SELECT store_id, item_id, date, sales, year(date) AS year, month(date) AS month, quarter(date) AS quarter, day(date) AS day,
    weekofyear(date) AS week, isodow(date) - 1 AS day_of_week,
    CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS is_month_start,
    CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS is_month_end,
    day(date) AS day_of_month, weekofyear(date) AS week_of_year FROM panel
