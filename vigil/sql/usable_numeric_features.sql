-- Numeric features with at least three distinct edges, and their bin count.
WITH
{scoped_inputs},
{numeric_long},
{exact_edges_cte}
SELECT feature_name, CAST(len(edges) - 1 AS INTEGER) AS bin_count FROM edges
