-- Intent accuracy and count per agent and daily period.
WITH
{scoped_inputs}
SELECT agent_name, metric_time, count(*) AS prediction_count,
       avg(CASE WHEN pred_class = label_class THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS accuracy
FROM score GROUP BY agent_name, metric_time
