-- Every feature's PSI in the newest period.
WITH detail AS ({feature_drift_detail})
SELECT model_name, metric_time, feature_name, psi FROM detail WHERE metric_time = (SELECT max(metric_time) FROM detail)
