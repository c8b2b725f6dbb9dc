-- Each agent's newest period from the per-agent daily metrics.
WITH m AS ({monitor_every_agent_daily})
SELECT model_name AS agent_name, metric_time, overall_status, max_feature_psi, hallucination_rate_proxy, request_count
FROM m QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY metric_time DESC) = 1
