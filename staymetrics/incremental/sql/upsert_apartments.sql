SELECT *
FROM (FROM curated_apartments UNION ALL BY NAME FROM curated_apartment_updates)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY last_modified_timestamp DESC NULLS LAST, update_id DESC NULLS LAST,
             price DESC NULLS LAST, title DESC, is_active DESC, listing_created_on DESC NULLS LAST
) = 1
