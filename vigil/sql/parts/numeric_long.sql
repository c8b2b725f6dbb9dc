-- Usable numeric values of both sides in long form (a list of CTEs: num, num_ok).
num AS (
  SELECT 'baseline' AS side, NULL::TIMESTAMP AS metric_time, f.feature_name, f.value
  FROM base, LATERAL (VALUES ('feature_1', feature_1), ('feature_2', feature_2), ('feature_3', f3), ('feature_4', feature_4)) f(feature_name, value)
  UNION ALL
  SELECT 'scoring', metric_time, f.feature_name, f.value
  FROM score, LATERAL (VALUES ('feature_1', feature_1), ('feature_2', feature_2), ('feature_3', f3), ('feature_4', feature_4)) f(feature_name, value)
),
num_ok AS (SELECT * FROM num WHERE value IS NOT NULL AND NOT isnan(value))
