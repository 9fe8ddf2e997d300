WITH daily AS (
    SELECT id, price, last_modified_timestamp AS valid_from
    FROM curated_apartment_updates
    WHERE price IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY update_id DESC) = 1
), changes AS (
    FROM daily QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, (row_number() OVER timeline)::INTEGER AS version, price, valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY valid_from)
