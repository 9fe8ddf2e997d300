SELECT apartment_id, night + 1 AS gap_start,
       lead(night) OVER (PARTITION BY apartment_id ORDER BY night) AS gap_end,
       (gap_end - gap_start)::INTEGER AS vacant_nights
FROM occupied_nights
QUALIFY vacant_nights > 0
