CASE WHEN regexp_full_match($1, '[+-]?(\d+\.?\d*|\.\d+)')
     THEN regexp_extract($1, '^-?') || '0' || regexp_extract($1, '^[+-]?(\d*)', 1)
END
