-- The metrics rows of the daily intent-classifier run: drift summary, counts and accuracy; only PSI grades.
WITH
detail AS ({feature_drift_detail}),
q AS (SELECT metric_time, prediction_count AS request_count, accuracy FROM ({classification_accuracy_by_period})),
s AS (
  SELECT metric_time, avg(psi) AS avg_feature_psi, max(psi) AS max_feature_psi,
         CAST(count(*) FILTER (WHERE drift_status = 'critical') AS BIGINT) AS critical_feature_count,
         CAST(count(*) FILTER (WHERE drift_status = 'warning') AS BIGINT) AS warning_feature_count
  FROM detail GROUP BY metric_time
)
SELECT 'intent_daily' AS model_name, metric_time,
       CASE WHEN coalesce(max_feature_psi >= 0.25, false) THEN 'critical'
            WHEN coalesce(max_feature_psi >= 0.10, false) THEN 'warning' ELSE 'normal' END AS overall_status,
       avg_feature_psi, max_feature_psi, critical_feature_count, warning_feature_count,
       CAST(request_count AS BIGINT) AS request_count, CAST(request_count AS BIGINT) AS prediction_count,
       CAST(NULL AS DOUBLE) AS avg_response_length, CAST(NULL AS DOUBLE) AS hallucination_rate_proxy,
       CAST(NULL AS DOUBLE) AS overconfidence_rate, accuracy
FROM s FULL JOIN q USING (metric_time)
