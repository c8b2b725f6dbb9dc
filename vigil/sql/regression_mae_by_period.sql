-- Per daily period: prediction count and mean absolute error of pred_value.
WITH
{scoped_inputs}
SELECT metric_time, count(*) AS prediction_count, avg(abs(pred_value - label_value)) AS mae
FROM score GROUP BY metric_time
