-- Scoring rows inside the 7-day lookback with their UTC hour.
WITH
{scoped_inputs}
SELECT request_id, timezone('UTC', event_ts) AS event_ts, agent_name, CAST(date_trunc('hour', timezone('UTC', event_ts)) AS TIMESTAMP) AS metric_time FROM score
