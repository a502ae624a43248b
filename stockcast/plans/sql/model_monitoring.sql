WITH runs AS (SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY trained_at) = 1),
lr AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY trained_at DESC, run_id DESC) = 1)
SELECT r.dataset_id, count(*) AS run_count, any_value(lr.run_id) AS latest_run_id,
  any_value(lr.test_metrics.mae) AS latest_test_mae, any_value(lr.test_metrics.wape) AS latest_test_wape,
  list({'run_id': r.run_id, 'trained_at': r.trained_at, 'test_mae': r.test_metrics.mae} ORDER BY r.trained_at, r.run_id) AS mae_history,
  coalesce(any_value(lr.test_metrics.mae), 0) > 15 AS retraining_recommended, 15.0 AS retraining_threshold_mae
FROM runs r JOIN lr USING (dataset_id) GROUP BY r.dataset_id
