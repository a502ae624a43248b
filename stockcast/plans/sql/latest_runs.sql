WITH runs AS (SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY trained_at) = 1),
lr AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY trained_at DESC, run_id DESC) = 1)
SELECT dataset_id, run_id, algorithm, status, trained_at, horizon, residual_std, artifact_path FROM lr
