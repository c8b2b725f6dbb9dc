-- The feature detail rows of the standard daily run: PSI of feature_1..feature_4
-- (exact decile edges, features under three distinct edges skipped) and of
-- feature_cat_1, feature_cat_2 per daily period, with drift status.
WITH
{scoped_inputs},
{numeric_long},
{exact_edges_cte},
{binned_cte},
{categorical_long},
{dist_cte},
{psi_cte}
SELECT 'llm_daily' AS model_name, metric_time, feature_name, feature_type, psi,
       CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.10 THEN 'warning' ELSE 'normal' END AS drift_status
FROM psi
