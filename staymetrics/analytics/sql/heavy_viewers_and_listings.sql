SELECT kind, entity_id, count(*) AS view_estimate,
       (SELECT count(*) FROM user_viewing) AS total_views
FROM (
    SELECT 'listing' AS kind, apartment_id AS entity_id FROM user_viewing
    UNION ALL SELECT 'user', user_id FROM user_viewing
)
WHERE entity_id IS NOT NULL
GROUP BY kind, entity_id
HAVING count(*) * 1000 >= (SELECT count(*) FROM user_viewing)
