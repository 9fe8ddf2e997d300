SELECT id, max(price) AS price FROM curated_apartments GROUP BY id
