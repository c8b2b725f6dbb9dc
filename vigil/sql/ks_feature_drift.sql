-- Exact two-sample KS statistic per numeric feature and daily period, by brute
-- force: both empirical CDFs evaluated at every distinct value of either side.
WITH
{scoped_inputs},
{numeric_long},
b AS (SELECT feature_name, value FROM num_ok WHERE side = 'baseline'),
p AS (SELECT metric_time, feature_name, value FROM num_ok WHERE side = 'scoring'),
nb AS (SELECT feature_name, count(*) AS n_baseline FROM b GROUP BY feature_name),
np AS (SELECT metric_time, feature_name, count(*) AS n_period FROM p GROUP BY metric_time, feature_name),
pts AS (
  SELECT DISTINCT np.metric_time, np.feature_name, x.value
  FROM np JOIN (SELECT feature_name, value FROM b UNION SELECT feature_name, value FROM p) x USING (feature_name)
),
cdf AS (
  SELECT pts.metric_time, pts.feature_name,
         (SELECT count(*) FROM b WHERE b.feature_name = pts.feature_name AND b.value <= pts.value) AS cb,
         (SELECT count(*) FROM p WHERE p.feature_name = pts.feature_name AND p.metric_time = pts.metric_time
                                   AND p.value <= pts.value) AS cp
  FROM pts
)
SELECT metric_time, feature_name, max(abs(cb / n_baseline - cp / n_period)) AS ks,
       CAST(n_baseline AS BIGINT) AS n_baseline, CAST(n_period AS BIGINT) AS n_period
FROM cdf JOIN nb USING (feature_name) JOIN np USING (metric_time, feature_name)
GROUP BY metric_time, feature_name, n_baseline, n_period
