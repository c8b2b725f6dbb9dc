-- Baseline share of each category.
WITH
{scoped_inputs},
{numeric_long},
{exact_edges_cte},
{binned_cte},
{categorical_long},
{dist_cte},
{psi_cte}
SELECT feature_name, bucket, n, pct FROM dist WHERE side = 'baseline' AND feature_type = 'categorical'
