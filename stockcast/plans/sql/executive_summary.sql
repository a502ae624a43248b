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
allf AS (
  SELECT store_id, item_id, date, sales,
    year(date) AS year, month(date) AS month, quarter(date) AS quarter, day(date) AS day,
    weekofyear(date) AS week, isodow(date) - 1 AS day_of_week,
    CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS is_month_start,
    CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS is_month_end,
    day(date) AS day_of_month, weekofyear(date) AS week_of_year,
    lag(sales, 1) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST) AS lag_1,
    lag(sales, 2) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST) AS lag_2,
    lag(sales, 3) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST) AS lag_3,
    lag(sales, 7) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST) AS lag_7,
    lag(sales, 14) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST) AS lag_14,
    lag(sales, 21) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST) AS lag_21,
    lag(sales, 28) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST) AS lag_28,
    lag(sales, 30) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST) AS lag_30,
    lag(sales, 60) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST) AS lag_60,
    lag(sales, 90) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST) AS lag_90,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 3 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_mean_7,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) >= 7 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS rolling_mean_14,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 14 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_mean_28,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) >= 15 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS rolling_mean_30,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 3 THEN stddev_samp(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_std_7,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN stddev_samp(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_std_28,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN min(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_min_28,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN max(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_max_28,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN quantile_cont(sales, 0.5) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_median_28,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 5 THEN stddev_samp(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS demand_volatility,
    avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past_mean,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS recent,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 56 PRECEDING AND 29 PRECEDING) >= 5 THEN avg(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 56 PRECEDING AND 29 PRECEDING) END AS prior,
    CASE WHEN count(sales) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) >= 5 THEN
      count(CASE WHEN sales = 0 THEN 1 END) OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) / least(row_number() OVER (PARTITION BY store_id, item_id ORDER BY date, sales NULLS FIRST), 28) END AS intermittent_demand_indicator
  FROM panel),
ft AS (
  SELECT store_id, item_id, date, sales, year, month, quarter, day, week, day_of_week, is_weekend, is_month_start, is_month_end, day_of_month, week_of_year, lag_1, lag_2, lag_3, lag_7, lag_14, lag_21, lag_28, lag_30, lag_60, lag_90, rolling_mean_7, rolling_mean_14, rolling_mean_28, rolling_mean_30, rolling_std_7, rolling_std_28, rolling_min_28, rolling_max_28, rolling_median_28,
    demand_volatility,
    CASE WHEN demand_volatility IS NOT NULL AND past_mean <> 0 THEN demand_volatility / past_mean END AS coefficient_of_variation,
    1 - least(greatest(coalesce(CASE WHEN demand_volatility IS NOT NULL AND past_mean <> 0 THEN demand_volatility / past_mean END, 1.0), 0.0), 1.0) AS demand_stability_score,
    (recent - prior) / 28 AS trend_slope,
    CASE WHEN prior <> 0 THEN (recent - prior) / prior END AS recent_growth_rate,
    intermittent_demand_indicator
  FROM allf
  WHERE sales IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND lag_21 IS NOT NULL AND lag_28 IS NOT NULL AND lag_30 IS NOT NULL AND lag_60 IS NOT NULL AND lag_90 IS NOT NULL),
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
  FROM counts),
rec AS (
  SELECT store_id, item_id,
    avg(CASE WHEN rd <= 7 THEN sales END) AS last7_mean,
    CASE WHEN count(*) >= 35 THEN avg(CASE WHEN rd > 7 AND rd <= 35 THEN sales END) END AS prior28_mean,
    avg(sales) AS m, coalesce(stddev_samp(sales), 0.0) AS s
  FROM (SELECT store_id, item_id, sales, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date DESC, sales DESC NULLS LAST) AS rd FROM ft) r WHERE rd <= 90 GROUP BY store_id, item_id),
runs AS (SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY trained_at) = 1),
lr AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY trained_at DESC, run_id DESC) = 1),
alerts AS (
  SELECT count(*) AS n FROM (
    SELECT store_id FROM rec WHERE prior28_mean > 0 AND last7_mean > 1.5 * prior28_mean
    UNION ALL SELECT store_id FROM rec WHERE (CASE WHEN m = 0 THEN 0.0 ELSE s / m END) > 0.6))
SELECT CAST(1 AS BIGINT) AS dataset_id, (SELECT count(*) FROM sales_raw) AS records, (SELECT count(*) FROM cleaned) AS cleaned_records,
  (SELECT CAST(greatest(0, CAST(round_even(CAST(CAST(CAST(100 - (missing_values + duplicate_rows + invalid_dates + negative_sales + outliers) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE)) AS INTEGER) FROM ded) AS quality_score,
  (SELECT count(DISTINCT store_id) FROM sales_raw) AS stores, (SELECT count(DISTINCT item_id) FROM sales_raw) AS products,
  (SELECT n FROM alerts) AS alert_count,
  lr.run_id,
  CAST(round_even(CAST(CAST(CAST(lr.val_metrics.mae AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS val_mae, CAST(round_even(CAST(CAST(CAST(lr.val_metrics.rmse AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS val_rmse, CAST(round_even(CAST(CAST(CAST(lr.val_metrics.mape AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS val_mape, CAST(round_even(CAST(CAST(CAST(lr.val_metrics.smape AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS val_smape, CAST(round_even(CAST(CAST(CAST(lr.val_metrics.wape AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS val_wape, CAST(round_even(CAST(CAST(CAST(lr.val_metrics.bias AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS val_bias,
  CAST(round_even(CAST(CAST(CAST(lr.test_metrics.mae AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS test_mae, CAST(round_even(CAST(CAST(CAST(lr.test_metrics.rmse AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS test_rmse, CAST(round_even(CAST(CAST(CAST(lr.test_metrics.mape AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS test_mape, CAST(round_even(CAST(CAST(CAST(lr.test_metrics.smape AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS test_smape, CAST(round_even(CAST(CAST(CAST(lr.test_metrics.wape AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS test_wape, CAST(round_even(CAST(CAST(CAST(lr.test_metrics.bias AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS test_bias
FROM (SELECT 1) one LEFT JOIN lr ON lr.dataset_id = 1
