-- The archive's records with their two dates read as times.
SELECT *,
       CASE WHEN regexp_full_match(fields[29], '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(fields[29], '%m/%d/%Y %H:%M') END AS ordered_at,
       CASE WHEN regexp_full_match(fields[52], '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(fields[52], '%m/%d/%Y %H:%M') END AS shipped_at
FROM {{extract_records}}
