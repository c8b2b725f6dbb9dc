-- Per daily period request count with null quality columns.
WITH
{scoped_inputs}
SELECT metric_time, count(*) AS request_count, CAST(NULL AS DOUBLE) AS avg_response_length,
       CAST(NULL AS DOUBLE) AS hallucination_rate_proxy, CAST(NULL AS DOUBLE) AS overconfidence_rate
FROM score GROUP BY metric_time
