SELECT id AS apartment_id, min(cityname) AS cityname FROM curated_apartment_attributes GROUP BY id
