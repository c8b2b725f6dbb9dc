-- Usable numeric values with their decile bin (CTE: binned).
binned AS (
  SELECT side, metric_time, feature_name, value,
         CASE WHEN value < edges[1] OR value > edges[len(edges)] THEN 'unknown'
              ELSE 'bin_' || CAST(least(len(list_filter(edges, lambda e: e <= value)), len(edges) - 1) AS VARCHAR) END AS bucket
  FROM num_ok JOIN edges USING (feature_name)
)
