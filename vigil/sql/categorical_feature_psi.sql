-- PSI of each categorical feature per daily period.
WITH
{scoped_inputs},
{numeric_long},
{exact_edges_cte},
{binned_cte},
{categorical_long},
{dist_cte},
{psi_cte}
SELECT metric_time, feature_name, psi FROM psi WHERE feature_type = 'categorical'
