SELECT batch_date,
       count(*) AS stored_rows,
       count(DISTINCT update_id) AS distinct_updates,
       min(update_id) AS first_update_id,
       max(update_id) AS last_update_id,
       sum(total_price)::DECIMAL(20,2) AS price_total
FROM raw_booking_updates
GROUP BY batch_date
