-- PSI per feature and period over the union of buckets (CTEs: e, a, periods, pairs, merged, psi).
e AS (SELECT feature_name, feature_type, bucket, pct FROM dist WHERE side = 'baseline'),
a AS (SELECT metric_time, feature_name, feature_type, bucket, pct FROM dist WHERE side = 'scoring'),
periods AS (SELECT DISTINCT metric_time, feature_name, feature_type FROM a),
pairs AS (
  SELECT p.metric_time, p.feature_name, p.feature_type, e.bucket, e.pct AS e_pct, NULL::DOUBLE AS a_pct
  FROM periods p JOIN e USING (feature_name, feature_type)
  UNION ALL
  SELECT metric_time, feature_name, feature_type, bucket, NULL, pct FROM a
),
merged AS (
  SELECT metric_time, feature_name, feature_type, bucket,
         coalesce(max(e_pct), 0) AS e_raw, coalesce(max(a_pct), 0) AS a_raw,
         greatest(coalesce(max(e_pct), 0), 1e-6) AS ev, greatest(coalesce(max(a_pct), 0), 1e-6) AS av
  FROM pairs GROUP BY ALL
),
psi AS (
  SELECT metric_time, feature_name, feature_type, sum((av - ev) * ln(av / ev)) AS psi
  FROM merged GROUP BY ALL
)
