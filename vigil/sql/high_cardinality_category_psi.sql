-- PSI per daily period of the product code feature_cat_3 alone, with drift status.
WITH
{scoped_inputs},
binned AS (
  SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS TIMESTAMP) AS metric_time, CAST(NULL AS VARCHAR) AS feature_name,
         CAST(NULL AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS bucket
  WHERE false
),
cat AS (
  SELECT 'baseline' AS side, NULL::TIMESTAMP AS metric_time, 'feature_cat_3' AS feature_name, coalesce(feature_cat_3, 'NULL') AS bucket FROM base
  UNION ALL
  SELECT 'scoring', metric_time, 'feature_cat_3', coalesce(feature_cat_3, 'NULL') FROM score
),
{dist_cte},
{psi_cte}
SELECT metric_time, feature_name, psi,
       CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.10 THEN 'warning' ELSE 'normal' END AS drift_status
FROM psi
