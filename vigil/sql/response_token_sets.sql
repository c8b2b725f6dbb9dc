-- Distinct normalised words of each request's responses.
WITH
{scoped_inputs}
SELECT DISTINCT request_id, unnest(list_transform(list_filter(string_split_regex(response, '[\t-\r\x1c-\x20\x{85}\p{Z}]+'), lambda p: length(p) > 3), lambda p: lower(trim(p, '.,!?;:()[]{}"''')))) AS token
FROM score WHERE response IS NOT NULL
