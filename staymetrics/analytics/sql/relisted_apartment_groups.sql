WITH RECURSIVE links AS (
    SELECT own.id, other.id AS other
    FROM curated_apartment_attributes own JOIN curated_apartment_attributes other
      ON lower(own.cityname) = lower(other.cityname) AND lower(own.address) = lower(other.address)
    UNION
    SELECT own.id, other.id
    FROM positioned_attributes own JOIN positioned_attributes other USING (latitude, longitude)
), reached(root, member) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION
    SELECT root, other FROM reached JOIN links ON id = member
)
SELECT member AS id, min(root) AS group_id, count(*) OVER (PARTITION BY min(root)) AS group_size
FROM reached
GROUP BY member
