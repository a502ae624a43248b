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
  WHERE date IS NOT NULL AND store_id IS NOT NULL AND item_id IS NOT NULL),
b AS (SELECT store_id, item_id, date, sales, CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 5 THEN stddev_samp(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS demand_volatility,
    avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past_mean,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS recent,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 56 PRECEDING AND 29 PRECEDING) >= 5 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 56 PRECEDING AND 29 PRECEDING) END AS prior,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN
      count(CASE WHEN sales = 0 THEN 1 END) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) / least(row_number() OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST), 28) END AS intermittent_demand_indicator FROM panel)
SELECT store_id, item_id, date, sales, demand_volatility,
    CASE WHEN demand_volatility IS NOT NULL AND past_mean <> 0 THEN demand_volatility / past_mean END AS coefficient_of_variation,
    1 - least(greatest(coalesce(CASE WHEN demand_volatility IS NOT NULL AND past_mean <> 0 THEN demand_volatility / past_mean END, 1.0), 0.0), 1.0) AS demand_stability_score,
    (recent - prior) / 28 AS trend_slope,
    CASE WHEN prior <> 0 THEN (recent - prior) / prior END AS recent_growth_rate,
    intermittent_demand_indicator FROM b
