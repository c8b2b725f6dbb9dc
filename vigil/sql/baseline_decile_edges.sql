-- Exact decile edges of each numeric feature from the baseline.
WITH
{scoped_inputs},
{numeric_long},
{exact_edges_cte}
SELECT feature_name, edges, CAST(len(edges) AS INTEGER) AS edge_count FROM all_edges
