SELECT *, NULL::BIGINT AS update_id
FROM curated_bookings ANTI JOIN winning_changes USING (booking_id)
UNION ALL BY NAME
SELECT * EXCLUDE (batch_date, changed_at, change_kind)
FROM winning_changes SEMI JOIN complete_changes USING (update_id)
