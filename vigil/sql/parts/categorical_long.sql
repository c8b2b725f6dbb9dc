-- Categorical values of both sides in long form, null as 'NULL' (CTE: cat).
cat AS (
  SELECT 'baseline' AS side, NULL::TIMESTAMP AS metric_time, f.feature_name, coalesce(f.v, 'NULL') AS bucket
  FROM base, LATERAL (VALUES ('feature_cat_1', feature_cat_1), ('feature_cat_2', feature_cat_2)) f(feature_name, v)
  UNION ALL
  SELECT 'scoring', metric_time, f.feature_name, coalesce(f.v, 'NULL')
  FROM score, LATERAL (VALUES ('feature_cat_1', feature_cat_1), ('feature_cat_2', feature_cat_2)) f(feature_name, v)
)
