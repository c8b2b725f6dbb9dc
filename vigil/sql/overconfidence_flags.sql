-- Per scoring row: whether the response uses a certainty phrase as a whole word.
WITH f AS ({quality_flags})
SELECT request_id, metric_time, overconfident_language_flag FROM f
