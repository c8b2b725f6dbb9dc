-- Per scoring row: response and shared word counts, grounded flag and hallucination proxy.
WITH f AS ({quality_flags})
SELECT request_id, metric_time, response_tokens, shared_tokens, is_grounded_proxy,
       1 - is_grounded_proxy AS hallucination_proxy
FROM f
