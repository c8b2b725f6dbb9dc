-- Per daily period quality with no context column: the hallucination rate is null.
WITH f AS ({quality_flags})
SELECT metric_time, count(*) AS request_count, avg(response_length) AS avg_response_length,
       CAST(NULL AS DOUBLE) AS hallucination_rate_proxy, avg(overconfident_language_flag) AS overconfidence_rate
FROM f GROUP BY metric_time
