WITH runs AS (SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY trained_at) = 1),
lr AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY trained_at DESC, run_id DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY trained_at DESC, run_id DESC) AS INTEGER) AS position, run_id, dataset_id, algorithm, status, trained_at,
  val_metrics.mae AS val_mae, val_metrics.rmse AS val_rmse, val_metrics.mape AS val_mape, val_metrics.smape AS val_smape, val_metrics.wape AS val_wape, val_metrics.bias AS val_bias, test_metrics.mae AS test_mae, test_metrics.rmse AS test_rmse, test_metrics.mape AS test_mape, test_metrics.smape AS test_smape, test_metrics.wape AS test_wape, test_metrics.bias AS test_bias
FROM runs
