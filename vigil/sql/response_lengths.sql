-- Per scoring row: the response length in characters.
WITH f AS ({quality_flags})
SELECT request_id, metric_time, response_length FROM f
