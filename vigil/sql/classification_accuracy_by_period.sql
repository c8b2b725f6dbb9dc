-- Per daily period: prediction count and accuracy of pred_class against label_class.
WITH
{scoped_inputs}
SELECT metric_time, count(*) AS prediction_count,
       avg(CASE WHEN pred_class = label_class THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS accuracy
FROM score GROUP BY metric_time
