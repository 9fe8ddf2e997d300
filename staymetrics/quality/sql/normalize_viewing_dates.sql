SELECT * REPLACE (mixed_day_first(viewed_at)::VARCHAR AS viewed_at)
FROM trimmed_origin_viewing
