-- The metrics history after an incremental refresh: the current run's rows, plus the
-- earlier run's rows (for llm_daily and a copy as other_model) for every model and
-- period the current run does not recompute.
WITH
now AS ({monitor_llm_agent_daily}),
earlier AS ({monitor_llm_agent_daily_earlier_run}),
prior AS (SELECT * FROM earlier UNION ALL SELECT * REPLACE ('other_model' AS model_name) FROM earlier)
SELECT * FROM now
UNION ALL
SELECT * FROM prior WHERE NOT EXISTS (
  SELECT 1 FROM now WHERE now.model_name = prior.model_name AND now.metric_time = prior.metric_time)
