WITH pol_latest AS (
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
  FROM pol_latest)
SELECT * FROM eff
