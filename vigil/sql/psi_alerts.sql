-- Periods whose max PSI reaches 0.25.
WITH m AS ({monitor_llm_agent_daily})
SELECT model_name, metric_time, max_feature_psi, overall_status FROM m WHERE max_feature_psi >= 0.25
