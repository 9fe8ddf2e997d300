WITH people AS (
    SELECT user_id, apartment_id, count(*) OVER (PARTITION BY apartment_id) AS audience
    FROM viewed_pairs
    WHERE listings <= 200
), shared AS (
    SELECT own.apartment_id, other.apartment_id AS other_id, count(*) AS shared_viewers,
           count(*) / sqrt(max(own.audience * other.audience)) AS similarity
    FROM people own JOIN people other USING (user_id)
    WHERE own.apartment_id <> other.apartment_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT apartment_id,
       (row_number() OVER (PARTITION BY apartment_id ORDER BY shared_viewers DESC, other_id))
           ::INTEGER AS place,
       other_id, shared_viewers, similarity
FROM shared
QUALIFY place <= 5
