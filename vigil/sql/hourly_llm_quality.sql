-- LLM quality per UTC hour.
WITH f AS ({quality_flags})
SELECT CAST(date_trunc('hour', timezone('UTC', event_ts)) AS TIMESTAMP) AS metric_time, count(*) AS request_count,
       avg(response_length) AS avg_response_length, avg(1 - is_grounded_proxy) AS hallucination_rate_proxy,
       avg(overconfident_language_flag) AS overconfidence_rate
FROM f GROUP BY 1
