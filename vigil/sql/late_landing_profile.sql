-- Per daily period and number of daily runs missed: rows, share seen by then and longest delay.
WITH runs AS (
  SELECT date_trunc('day', event_ts) AS metric_time, ingested_ts, date_trunc('day', event_ts) + INTERVAL 1 DAY AS first_run
  FROM inference_logs WHERE event_ts IS NOT NULL
),
late AS (
  SELECT metric_time, greatest(date_diff('day', first_run, date_trunc('day', ingested_ts)) + 1, 0)::INTEGER AS runs_missed,
         greatest(epoch_us(ingested_ts) - epoch_us(first_run), 0) / 3600000000 AS delay
  FROM runs
)
SELECT metric_time, runs_missed, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY metric_time ORDER BY runs_missed) / sum(count(*)) OVER (PARTITION BY metric_time) AS seen_share,
       max(delay) AS max_delay_hours
FROM late GROUP BY metric_time, runs_missed
