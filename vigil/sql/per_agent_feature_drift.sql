-- Feature PSI per agent, feature and daily period, each agent against its own baseline rows.
WITH
{scoped_inputs},
{agent_chain}
SELECT agent_name, metric_time, feature_name, feature_type, psi,
       CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.10 THEN 'warning' ELSE 'normal' END AS drift_status
FROM psi
