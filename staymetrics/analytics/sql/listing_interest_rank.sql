WITH RECURSIVE scores(iteration, apartment_id, score) AS (
    SELECT 0, apartment_id, 1 / count(*) OVER () FROM viewed_pairs GROUP BY apartment_id
    UNION ALL
    SELECT iteration + 1, apartment_id,
           0.15::DOUBLE / count(*) OVER () + 0.85 * sum(held / listings)
    FROM (
        SELECT iteration, user_id, sum(score / viewers) AS held
        FROM scores JOIN viewed_pairs USING (apartment_id)
        WHERE iteration < 10
        GROUP BY ALL
    ) JOIN viewed_pairs USING (user_id)
    GROUP BY iteration, apartment_id
)
SELECT DISTINCT apartment_id, viewers, score
FROM scores JOIN viewed_pairs USING (apartment_id)
WHERE iteration = 10
