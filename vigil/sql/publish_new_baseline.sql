-- Rows of November whose day has few ungrounded answers, without retries.
WITH words AS (
  SELECT date_trunc('day', event_ts) AS day, response, retrieved_context,
         list_distinct(list_transform(list_filter(string_split_regex(response, '[\t-\r\x1c-\x20\x{85}\p{Z}]+'), lambda p: length(p) > 3), lambda p: lower(trim(p, '.,!?;:()[]{}"''')))) AS said,
         list_distinct(list_transform(list_filter(string_split_regex(retrieved_context, '[\t-\r\x1c-\x20\x{85}\p{Z}]+'), lambda p: length(p) > 3), lambda p: lower(trim(p, '.,!?;:()[]{}"''')))) AS found
  FROM inference_logs
  WHERE event_ts >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
),
good AS (
  SELECT day FROM words GROUP BY day
  HAVING avg(CASE WHEN response IS NULL OR retrieved_context IS NULL OR len(said) = 0 THEN 1
                  WHEN len(list_intersect(said, found)) / len(said) >= 0.20 THEN 0 ELSE 1 END) < 0.05
),
landed AS (SELECT request_id, min(ingested_ts) AS first_landed FROM inference_logs GROUP BY request_id)
SELECT l.* FROM inference_logs l JOIN landed USING (request_id)
WHERE date_trunc('day', event_ts) IN (SELECT day FROM good) AND ingested_ts = first_landed
  AND event_ts >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
