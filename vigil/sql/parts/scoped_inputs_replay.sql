-- Scope of the daily replay: one run per day D from 2026-11-02 to 2026-12-01 at midnight UTC.
-- The run label takes the place of the agent key (agent_name) so the agent-keyed chain
-- scores each run separately: baseline rows are paired with every run whose 30-day
-- lookback holds them; log rows go to the run the day after their period, if they had
-- landed before it.
runs AS (
  SELECT CAST(d AS TIMESTAMP) AS run_at
  FROM range(TIMESTAMP '2026-11-02 00:00:00', TIMESTAMP '2026-12-02 00:00:00', INTERVAL 1 DAY) t(d)
),
base AS (
  SELECT b.* REPLACE (strftime(r.run_at, '%Y-%m-%d') AS agent_name),
         CASE WHEN regexp_full_match(trim(b.feature_3), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(b.feature_3) AS DOUBLE)
              WHEN regexp_full_match(lower(trim(b.feature_3)), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE)
              WHEN regexp_full_match(lower(trim(b.feature_3)), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE)
              ELSE NULL END AS f3
  FROM baseline_inferences b JOIN runs r ON timezone('UTC', b.event_ts) >= r.run_at - INTERVAL 30 DAY
),
score AS (
  SELECT s.* REPLACE (strftime(r.run_at, '%Y-%m-%d') AS agent_name),
         CASE WHEN regexp_full_match(trim(s.feature_3), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(s.feature_3) AS DOUBLE)
              WHEN regexp_full_match(lower(trim(s.feature_3)), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE)
              WHEN regexp_full_match(lower(trim(s.feature_3)), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE)
              ELSE NULL END AS f3
  FROM (SELECT *, CAST(date_trunc('day', timezone('UTC', event_ts)) AS TIMESTAMP) AS metric_time FROM inference_logs) s
  JOIN runs r ON s.metric_time = r.run_at - INTERVAL 1 DAY AND timezone('UTC', s.ingested_ts) < r.run_at
)
