-- The drift chain keyed by agent: every CTE of the standard run with agent_name in its
-- keys, so each agent gets its own edges, shares and PSI (CTEs: num_ok, ranked,
-- targets, edges, binned, cat, counts, dist, e, a, periods, pairs, merged, psi).
num AS (
  SELECT 'baseline' AS side, NULL::TIMESTAMP AS metric_time, agent_name, f.feature_name, f.value
  FROM base, LATERAL (VALUES ('feature_1', feature_1), ('feature_2', feature_2), ('feature_3', f3), ('feature_4', feature_4)) f(feature_name, value)
  WHERE agent_name IS NOT NULL
  UNION ALL
  SELECT 'scoring', metric_time, agent_name, f.feature_name, f.value
  FROM score, LATERAL (VALUES ('feature_1', feature_1), ('feature_2', feature_2), ('feature_3', f3), ('feature_4', feature_4)) f(feature_name, value)
  WHERE agent_name IS NOT NULL
),
num_ok AS (SELECT * FROM num WHERE value IS NOT NULL AND NOT isnan(value)),
ranked AS (
  SELECT agent_name, feature_name, value,
         row_number() OVER (PARTITION BY agent_name, feature_name ORDER BY value) AS r,
         count(*) OVER (PARTITION BY agent_name, feature_name) AS n
  FROM num_ok WHERE side = 'baseline'
),
targets AS (
  SELECT DISTINCT agent_name, feature_name, greatest(1, CAST(ceil(i * n / 10.0) AS BIGINT)) AS r
  FROM (SELECT DISTINCT agent_name, feature_name, n FROM ranked), range(0, 11) t(i)
),
edges AS (
  SELECT agent_name, feature_name, list_sort(list_distinct(list(value))) AS edges
  FROM ranked JOIN targets USING (agent_name, feature_name, r)
  GROUP BY agent_name, feature_name
  HAVING len(list_distinct(list(value))) >= 3
),
binned AS (
  SELECT side, metric_time, agent_name, feature_name,
         CASE WHEN value < edges[1] OR value > edges[len(edges)] THEN 'unknown'
              ELSE 'bin_' || CAST(least(len(list_filter(edges, lambda e: e <= value)), len(edges) - 1) AS VARCHAR) END AS bucket
  FROM num_ok JOIN edges USING (agent_name, feature_name)
),
cat AS (
  SELECT 'baseline' AS side, NULL::TIMESTAMP AS metric_time, agent_name, f.feature_name, coalesce(f.v, 'NULL') AS bucket
  FROM base, LATERAL (VALUES ('feature_cat_1', feature_cat_1), ('feature_cat_2', feature_cat_2)) f(feature_name, v)
  WHERE agent_name IS NOT NULL
  UNION ALL
  SELECT 'scoring', metric_time, agent_name, f.feature_name, coalesce(f.v, 'NULL')
  FROM score, LATERAL (VALUES ('feature_cat_1', feature_cat_1), ('feature_cat_2', feature_cat_2)) f(feature_name, v)
  WHERE agent_name IS NOT NULL
),
obs AS (
  SELECT side, metric_time, agent_name, feature_name, 'numeric' AS feature_type, bucket FROM binned
  UNION ALL
  SELECT side, metric_time, agent_name, feature_name, 'categorical', bucket FROM cat
),
counts AS (
  SELECT side, metric_time, agent_name, feature_name, feature_type, bucket, count(*) AS n FROM obs GROUP BY ALL
),
dist AS (
  SELECT *, n / sum(n) OVER (PARTITION BY side, metric_time, agent_name, feature_name) AS pct FROM counts
),
e AS (SELECT agent_name, feature_name, feature_type, bucket, pct FROM dist WHERE side = 'baseline'),
a AS (SELECT metric_time, agent_name, feature_name, feature_type, bucket, pct FROM dist WHERE side = 'scoring'),
periods AS (SELECT DISTINCT metric_time, agent_name, feature_name, feature_type FROM a),
pairs AS (
  SELECT p.metric_time, p.agent_name, p.feature_name, p.feature_type, e.bucket, e.pct AS e_pct, NULL::DOUBLE AS a_pct
  FROM periods p JOIN e USING (agent_name, feature_name, feature_type)
  UNION ALL
  SELECT metric_time, agent_name, feature_name, feature_type, bucket, NULL, pct FROM a
),
merged AS (
  SELECT metric_time, agent_name, feature_name, feature_type, bucket,
         greatest(coalesce(max(e_pct), 0), 1e-6) AS ev, greatest(coalesce(max(a_pct), 0), 1e-6) AS av
  FROM pairs GROUP BY ALL
),
psi AS (
  SELECT metric_time, agent_name, feature_name, feature_type, sum((av - ev) * ln(av / ev)) AS psi
  FROM merged GROUP BY ALL
)
