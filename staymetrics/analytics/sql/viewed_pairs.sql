-- Who viewed what, with how many listings the user has and how many viewers the listing has.
SELECT *,
       count(*) OVER (PARTITION BY user_id) AS listings,
       count(*) OVER (PARTITION BY apartment_id) AS viewers
FROM (SELECT DISTINCT user_id, apartment_id FROM curated_user_viewing)
