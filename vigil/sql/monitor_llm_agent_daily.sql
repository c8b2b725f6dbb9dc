-- The metrics rows of the standard daily LLM-agent run: drift summary and quality
-- per period, fully outer joined, graded by PSI and hallucination thresholds.
WITH
detail AS ({feature_drift_detail}),
q AS ({llm_quality_by_period}),
s AS (
  SELECT metric_time, avg(psi) AS avg_feature_psi, max(psi) AS max_feature_psi,
         CAST(count(*) FILTER (WHERE drift_status = 'critical') AS BIGINT) AS critical_feature_count,
         CAST(count(*) FILTER (WHERE drift_status = 'warning') AS BIGINT) AS warning_feature_count
  FROM detail GROUP BY metric_time
)
SELECT 'llm_daily' AS model_name, metric_time,
       CASE WHEN coalesce(max_feature_psi >= 0.25, false) OR coalesce(hallucination_rate_proxy >= 0.10, false) THEN 'critical'
            WHEN coalesce(max_feature_psi >= 0.10, false) OR coalesce(hallucination_rate_proxy >= 0.05, false) THEN 'warning'
            ELSE 'normal' END AS overall_status,
       avg_feature_psi, max_feature_psi, critical_feature_count, warning_feature_count,
       CAST(request_count AS BIGINT) AS request_count, CAST(request_count AS BIGINT) AS prediction_count,
       avg_response_length, hallucination_rate_proxy, overconfidence_rate
FROM s FULL JOIN q USING (metric_time)
