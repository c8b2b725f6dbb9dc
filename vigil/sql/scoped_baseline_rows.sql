-- Baseline rows inside the 30-day baseline lookback.
WITH
{scoped_inputs}
SELECT request_id, timezone('UTC', event_ts) AS event_ts, agent_name FROM base
