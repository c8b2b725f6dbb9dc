-- Periods whose hallucination rate reaches 0.10.
WITH m AS ({monitor_llm_agent_daily})
SELECT model_name, metric_time, hallucination_rate_proxy, overall_status FROM m WHERE hallucination_rate_proxy >= 0.10
