-- Feature name, PSI, status and period of every detail row.
WITH detail AS ({feature_drift_detail})
SELECT feature_name, psi, drift_status, metric_time FROM detail
