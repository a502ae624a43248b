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
SELECT store_id, item_id, date, sales, CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 3 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_mean_7,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) >= 7 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS rolling_mean_14,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 14 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_mean_28,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) >= 15 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS rolling_mean_30,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 3 THEN stddev_samp(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_std_7,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN stddev_samp(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_std_28,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN min(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_min_28,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN max(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_max_28,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN quantile_cont(sales, 0.5) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_median_28 FROM panel
