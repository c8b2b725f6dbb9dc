-- LLM quality per agent and daily period.
WITH f AS ({quality_flags})
SELECT agent_name, metric_time, count(*) AS request_count, avg(response_length) AS avg_response_length,
       avg(1 - is_grounded_proxy) AS hallucination_rate_proxy, avg(overconfident_language_flag) AS overconfidence_rate
FROM f GROUP BY agent_name, metric_time
