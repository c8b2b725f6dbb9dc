-- Shares of every bucket per side, period and feature (CTEs: obs, counts, dist).
obs AS (
  SELECT side, metric_time, feature_name, 'numeric' AS feature_type, bucket FROM binned
  UNION ALL
  SELECT side, metric_time, feature_name, 'categorical', bucket FROM cat
),
counts AS (
  SELECT side, metric_time, feature_name, feature_type, bucket, count(*) AS n FROM obs GROUP BY ALL
),
dist AS (
  SELECT *, n / sum(n) OVER (PARTITION BY side, metric_time, feature_name) AS pct FROM counts
)
