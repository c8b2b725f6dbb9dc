-- The daily LLM-agent metrics once per agent (model_name is the agent), each agent
-- against its own baseline rows.
WITH
detail AS (
  WITH {scoped_inputs}, {agent_chain}
  SELECT agent_name, metric_time, psi,
         CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.10 THEN 'warning' ELSE 'normal' END AS drift_status
  FROM psi
),
q AS (SELECT * FROM ({llm_quality_per_agent}) WHERE agent_name IS NOT NULL),
s AS (
  SELECT agent_name, metric_time, avg(psi) AS avg_feature_psi, max(psi) AS max_feature_psi,
         CAST(count(*) FILTER (WHERE drift_status = 'critical') AS BIGINT) AS critical_feature_count,
         CAST(count(*) FILTER (WHERE drift_status = 'warning') AS BIGINT) AS warning_feature_count
  FROM detail GROUP BY agent_name, metric_time
)
SELECT agent_name AS model_name, metric_time,
       CASE WHEN coalesce(max_feature_psi >= 0.25, false) OR coalesce(hallucination_rate_proxy >= 0.10, false) THEN 'critical'
            WHEN coalesce(max_feature_psi >= 0.10, false) OR coalesce(hallucination_rate_proxy >= 0.05, false) THEN 'warning'
            ELSE 'normal' END AS overall_status,
       avg_feature_psi, max_feature_psi, critical_feature_count, warning_feature_count,
       CAST(request_count AS BIGINT) AS request_count, CAST(request_count AS BIGINT) AS prediction_count,
       avg_response_length, hallucination_rate_proxy, overconfidence_rate
FROM s FULL JOIN q USING (agent_name, metric_time)
