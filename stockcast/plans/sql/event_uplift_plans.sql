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
ranked AS (SELECT store_id, item_id, sales, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date DESC, sales DESC NULLS LAST) AS rd FROM ft),
stats AS (
  SELECT store_id, item_id,
    avg(CASE WHEN rd <= 90 THEN sales END) AS avg_daily_demand,
    stddev_samp(CASE WHEN rd <= 90 THEN sales END) AS demand_std,
    CASE WHEN count(*) >= 30 THEN sum(CASE WHEN rd <= 365 THEN sales END)
         ELSE 365 * avg(CASE WHEN rd <= 90 THEN sales END) END AS annual_demand,
    count(*) AS history_rows
  FROM ranked GROUP BY store_id, item_id),
pol_latest AS (
  SELECT * FROM inventory_policy
  QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY updated_at DESC) = 1),
eff AS (
  SELECT store_id, item_id,
    CAST(coalesce(lead_time_days, 7) AS INTEGER) AS lead_time_days,
    coalesce(service_level, 0.95) AS service_level,
    CASE
      WHEN abs(coalesce(service_level, 0.95) - 0.90) <= abs(coalesce(service_level, 0.95) - 0.95) AND abs(coalesce(service_level, 0.95) - 0.90) <= abs(coalesce(service_level, 0.95) - 0.975) AND abs(coalesce(service_level, 0.95) - 0.90) <= abs(coalesce(service_level, 0.95) - 0.99) THEN 1.2816
      WHEN abs(coalesce(service_level, 0.95) - 0.95) <= abs(coalesce(service_level, 0.95) - 0.975) AND abs(coalesce(service_level, 0.95) - 0.95) <= abs(coalesce(service_level, 0.95) - 0.99) THEN 1.6449
      WHEN abs(coalesce(service_level, 0.95) - 0.975) <= abs(coalesce(service_level, 0.95) - 0.99) THEN 1.96 ELSE 2.3263 END AS z,
    coalesce(ordering_cost, 50.0) AS ordering_cost,
    coalesce(holding_cost_per_unit_per_year, 5.0) AS holding_cost_per_unit_per_year,
    coalesce(current_stock, 100.0) AS current_stock,
    coalesce(min_order_qty, 0.0) AS min_order_qty,
    CAST(max_stock_capacity AS DOUBLE) AS max_stock_capacity
  FROM pol_latest),
base_sp AS (
  SELECT s.store_id, s.item_id, s.avg_daily_demand AS mu, s.demand_std AS sigma, s.annual_demand AS d, s.history_rows,
    s.avg_daily_demand, s.demand_std, s.annual_demand,
    coalesce(e.lead_time_days, 7) AS l, coalesce(e.service_level, 0.95) AS service_level,
    coalesce(e.z, 1.6449) AS z, coalesce(e.ordering_cost, 50.0) AS s_cost,
    coalesce(e.holding_cost_per_unit_per_year, 5.0) AS h, coalesce(e.current_stock, 100.0) AS stock,
    coalesce(e.min_order_qty, 0.0) AS min_q, e.max_stock_capacity AS cap
  FROM stats s LEFT JOIN eff e USING (store_id, item_id)),
sp AS (
  SELECT b.* REPLACE (b.mu * (1 + e.expected_demand_impact_pct / 100) AS mu, b.sigma * (1 + e.expected_demand_impact_pct / 100) AS sigma,
                      b.d * (1 + e.expected_demand_impact_pct / 100) AS d),
    e.event_id, e.name, e.start_date, e.end_date, e.expected_demand_impact_pct
  FROM base_sp b, business_events e WHERE e.expected_demand_impact_pct IS NOT NULL),
q1 AS (
  SELECT *, mu * l AS ltd, z * sigma * sqrt(l) AS ss, mu * l + z * sigma * sqrt(l) AS rop,
    CASE WHEN h > 0 AND d > 0 THEN sqrt(2 * d * s_cost / h) ELSE 0.0 END AS eoq
  FROM sp),
q2 AS (
  SELECT *, CASE WHEN rop IS NULL THEN 0.0 ELSE greatest(0.0, rop + eoq - stock) END AS o0 FROM q1),
q3 AS (
  SELECT *, o0 AS o1 FROM q2),
q AS (
  SELECT *, o1 AS ord,
    CASE WHEN stock < ss THEN 'CRITICAL' WHEN stock < rop THEN 'HIGH' WHEN stock < 1.25 * rop THEN 'MEDIUM' ELSE 'LOW' END AS risk,
    CASE WHEN mu <= 0 THEN true WHEN ss IS NULL THEN false ELSE stock / mu > 3 * (l + ss / mu) END AS over
  FROM q3)
SELECT store_id, item_id, event_id, name, start_date, end_date, expected_demand_impact_pct, CAST(round_even(CAST(CAST(CAST(mu AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS forecast_demand_with_event,
  CAST(round_even(CAST(CAST(CAST(ss AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS safety_stock, CAST(round_even(CAST(CAST(CAST(rop AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS reorder_point, CAST(round_even(CAST(CAST(CAST(eoq AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS eoq, CAST(round_even(CAST(CAST(CAST(ord AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS suggested_order,
  risk AS stockout_risk, over AS overstock_risk FROM q
