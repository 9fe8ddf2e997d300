SELECT booking_id, update_id,
       change_kind IS NOT DISTINCT FROM 'delete' AS is_deleted,
       CASE WHEN NOT is_deleted THEN booking_status END AS booking_status,
       CASE WHEN NOT is_deleted THEN total_price END AS total_price,
       change_count
FROM winning_changes JOIN (
    SELECT booking_id, count(DISTINCT update_id) AS change_count FROM booking_updates GROUP BY ALL
) USING (booking_id)
