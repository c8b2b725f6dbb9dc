-- Categorical values of both sides in long form.
WITH
{scoped_inputs},
{categorical_long}
SELECT side, metric_time, feature_name, bucket FROM cat
