-- Alert rows over the streamed metrics (equal to the batch metrics): hallucination
-- rate at or above 0.10 and max PSI at or above 0.25.
WITH m AS ({monitor_llm_agent_daily})
SELECT model_name, metric_time, 'hallucination' AS alert_type, hallucination_rate_proxy AS value FROM m
WHERE hallucination_rate_proxy >= 0.10
UNION ALL
SELECT model_name, metric_time, 'psi', max_feature_psi FROM m WHERE max_feature_psi >= 0.25
