-- Max PSI, hallucination rate and request count in long form.
WITH m AS ({monitor_llm_agent_daily})
SELECT model_name, metric_time, 'max_feature_psi' AS metric, max_feature_psi AS value FROM m
UNION ALL SELECT model_name, metric_time, 'hallucination_rate_proxy', hallucination_rate_proxy FROM m
UNION ALL SELECT model_name, metric_time, 'request_count', CAST(request_count AS DOUBLE) FROM m
