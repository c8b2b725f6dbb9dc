-- Each bucket's PSI term per feature and period over the union of buckets.
WITH
{scoped_inputs},
{numeric_long},
{exact_edges_cte},
{binned_cte},
{categorical_long},
{dist_cte},
{psi_cte}
SELECT metric_time, feature_name, feature_type, bucket, e_raw AS expected_pct, a_raw AS actual_pct,
       (av - ev) * ln(av / ev) AS contribution
FROM merged
