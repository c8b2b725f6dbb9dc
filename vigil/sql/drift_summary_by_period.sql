-- Per period: mean and max PSI and the critical and warning feature counts.
WITH detail AS ({feature_drift_detail})
SELECT metric_time, avg(psi) AS avg_feature_psi, max(psi) AS max_feature_psi,
       CAST(count(*) FILTER (WHERE drift_status = 'critical') AS BIGINT) AS critical_feature_count,
       CAST(count(*) FILTER (WHERE drift_status = 'warning') AS BIGINT) AS warning_feature_count
FROM detail GROUP BY metric_time
