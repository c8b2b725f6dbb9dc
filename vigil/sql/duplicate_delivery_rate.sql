-- Per daily period: rows, exact copies, retries of a request and the share of both.
WITH different AS (SELECT DISTINCT * FROM inference_logs),
ranked AS (
  SELECT date_trunc('day', event_ts) AS metric_time,
         row_number() OVER (PARTITION BY request_id ORDER BY ingested_ts, event_ts NULLS LAST) AS delivery
  FROM different
),
r AS (SELECT metric_time, count(*) AS different, count(*) FILTER (delivery > 1) AS retry_count FROM ranked GROUP BY metric_time),
n AS (SELECT date_trunc('day', event_ts) AS metric_time, count(*) AS row_count FROM inference_logs GROUP BY 1)
SELECT metric_time, row_count, row_count - different AS copy_count, retry_count,
       (row_count - different + retry_count) / row_count AS repeat_share
FROM n JOIN r USING (metric_time)
