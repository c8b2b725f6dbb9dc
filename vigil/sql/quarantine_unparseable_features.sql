-- Non-null feature_3 texts of both whole tables that are not numbers.
SELECT source_table, request_id, timezone('UTC', ingested_ts) AS ingested_ts, 'feature_3' AS feature_name, feature_3 AS raw_value
FROM (SELECT 'inference_logs' AS source_table, * FROM inference_logs
      UNION ALL BY NAME SELECT 'baseline_inferences' AS source_table, * FROM baseline_inferences)
WHERE feature_3 IS NOT NULL
  AND NOT regexp_full_match(trim(feature_3), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND NOT regexp_full_match(lower(trim(feature_3)), '[+-]?(inf|infinity|nan)')
