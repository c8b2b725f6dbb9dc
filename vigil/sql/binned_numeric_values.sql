-- Each usable numeric value with its bin.
WITH
{scoped_inputs},
{numeric_long},
{exact_edges_cte},
{binned_cte}
SELECT side, metric_time, feature_name, value, bucket FROM binned
