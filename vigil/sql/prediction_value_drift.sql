-- PSI per daily period of the predicted value pred_value in exact baseline decile bins, with drift status.
WITH
{scoped_inputs},
num_ok AS (
  SELECT 'baseline' AS side, NULL::TIMESTAMP AS metric_time, 'pred_value' AS feature_name, pred_value AS value
  FROM base WHERE pred_value IS NOT NULL AND NOT isnan(pred_value)
  UNION ALL
  SELECT 'scoring', metric_time, 'pred_value', pred_value
  FROM score WHERE pred_value IS NOT NULL AND NOT isnan(pred_value)
),
{exact_edges_cte},
{binned_cte},
cat AS (
  SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS TIMESTAMP) AS metric_time, CAST(NULL AS VARCHAR) AS feature_name,
         CAST(NULL AS VARCHAR) AS bucket
  WHERE false
),
{dist_cte},
{psi_cte}
SELECT metric_time, feature_name, psi,
       CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.10 THEN 'warning' ELSE 'normal' END AS drift_status
FROM psi
