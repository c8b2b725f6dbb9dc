-- Exact decile edges of the baseline numeric values (CTEs: ranked, targets, all_edges, edges).
ranked AS (
  SELECT feature_name, value,
         row_number() OVER (PARTITION BY feature_name ORDER BY value) AS r,
         count(*) OVER (PARTITION BY feature_name) AS n
  FROM num_ok WHERE side = 'baseline'
),
targets AS (
  SELECT DISTINCT feature_name, greatest(1, CAST(ceil(i * n / 10.0) AS BIGINT)) AS r
  FROM (SELECT DISTINCT feature_name, n FROM ranked), range(0, 11) t(i)
),
all_edges AS (
  SELECT feature_name, list_sort(list_distinct(list(value))) AS edges
  FROM ranked JOIN targets USING (feature_name, r)
  GROUP BY feature_name
),
edges AS (SELECT * FROM all_edges WHERE len(edges) >= 3)
