-- Scoring rows inside the 7-day lookback with their daily period.
WITH
{scoped_inputs}
SELECT request_id, timezone('UTC', event_ts) AS event_ts, agent_name, metric_time FROM score
