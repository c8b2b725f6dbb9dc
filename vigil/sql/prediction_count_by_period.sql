-- Per daily period row count.
WITH
{scoped_inputs}
SELECT metric_time, count(*) AS prediction_count FROM score GROUP BY metric_time
