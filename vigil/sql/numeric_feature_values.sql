-- Usable numeric values of baseline and scoring rows in long form.
WITH
{scoped_inputs},
{numeric_long}
SELECT side, metric_time, feature_name, value FROM num_ok
