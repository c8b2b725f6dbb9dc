-- Shared scope of the standard run: baseline rows from 2026-11-01 and scoring rows
-- from 2026-11-24 (run time 2026-12-01 00:00 UTC, lookbacks 30 and 7 days), each
-- numeric feature read as a double, the daily period in UTC.
base AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(feature_3), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(feature_3) AS DOUBLE)
              WHEN regexp_full_match(lower(trim(feature_3)), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE)
              WHEN regexp_full_match(lower(trim(feature_3)), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE)
              ELSE NULL END AS f3
  FROM baseline_inferences
  WHERE event_ts >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
),
score AS (
  SELECT *,
         CAST(date_trunc('day', timezone('UTC', event_ts)) AS TIMESTAMP) AS metric_time,
         CASE WHEN regexp_full_match(trim(feature_3), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(feature_3) AS DOUBLE)
              WHEN regexp_full_match(lower(trim(feature_3)), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE)
              WHEN regexp_full_match(lower(trim(feature_3)), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE)
              ELSE NULL END AS f3
  FROM inference_logs
  WHERE event_ts >= TIMESTAMPTZ '2026-11-24 00:00:00+00'
)
