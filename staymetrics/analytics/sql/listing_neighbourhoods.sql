WITH RECURSIVE listings AS (
    FROM positioned_attributes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) = 1
), near AS (
    SELECT own.id, other.id AS other
    FROM listings own JOIN listings other
      ON other.latitude BETWEEN own.latitude - 0.003 AND own.latitude + 0.003
    WHERE 2 * 6371000 * asin(sqrt(
        pow(sin(radians(own.latitude - other.latitude) / 2), 2)
        + cos(radians(own.latitude)) * cos(radians(other.latitude))
        * pow(sin(radians(own.longitude - other.longitude) / 2), 2)
    )) <= 250
), counted AS (
    SELECT id, count(*) AS neighbours FROM near GROUP BY id
), links AS (
    FROM near
    WHERE id IN (SELECT id FROM counted WHERE neighbours >= 5)
      AND other IN (SELECT id FROM counted WHERE neighbours >= 5)
), reached(root, member) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION
    SELECT root, other FROM reached JOIN links ON id = member
)
SELECT id, neighbours,
       CASE WHEN neighbours >= 5 THEN 'core' WHEN count(root) > 0 THEN 'border' ELSE 'isolated' END
           AS kind,
       min(root) AS neighbourhood_id
FROM counted JOIN near USING (id) LEFT JOIN reached ON member = other
GROUP BY id, neighbours
