-- Per scoring row of the standard run: response length, response and shared word
-- counts, grounded flag, hallucination proxy and overconfidence flag.
WITH
{scoped_inputs},
tok AS (
  SELECT request_id, event_ts, agent_name, metric_time, response, retrieved_context,
         list_distinct(list_transform(list_filter(string_split_regex(response, '[\t-\r\x1c-\x20\x{85}\p{Z}]+'), lambda p: length(p) > 3), lambda p: lower(trim(p, '.,!?;:()[]{}"''')))) AS rt,
         list_distinct(list_transform(list_filter(string_split_regex(retrieved_context, '[\t-\r\x1c-\x20\x{85}\p{Z}]+'), lambda p: length(p) > 3), lambda p: lower(trim(p, '.,!?;:()[]{}"''')))) AS ct
  FROM score
)
SELECT request_id, event_ts, agent_name, metric_time,
       CAST(length(response) AS INTEGER) AS response_length,
       CASE WHEN response IS NULL OR retrieved_context IS NULL THEN NULL ELSE CAST(len(rt) AS INTEGER) END AS response_tokens,
       CASE WHEN response IS NULL OR retrieved_context IS NULL THEN NULL ELSE CAST(len(list_intersect(rt, ct)) AS INTEGER) END AS shared_tokens,
       CASE WHEN response IS NULL OR retrieved_context IS NULL OR len(rt) = 0 THEN 0
            WHEN len(list_intersect(rt, ct)) / len(rt) >= 0.20 THEN 1 ELSE 0 END AS is_grounded_proxy,
       CASE WHEN regexp_matches(response, '(?i)(^|[^\p{L}\p{N}_])(always|never|guaranteed|definitely|certainly|proven|without a doubt)($|[^\p{L}\p{N}_])')
            THEN 1 ELSE 0 END AS overconfident_language_flag
FROM tok
