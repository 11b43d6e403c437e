SELECT line_id,
       file_name,
       line_no,
       CASE WHEN len(fields) <> 53 THEN 'field_count'
            WHEN list_bool_or(
                [fields[i] IS NOT NULL AND ints[i] IS NULL FOR i IN [2, 3, 7, 20, 37, 44, 51]]
                || [fields[i] IS NOT NULL AND bigints[i] IS NULL FOR i IN [8, 14, 21, 28, 30, 31, 34, 45, 46]]
                || [fields[i] IS NOT NULL AND doubles[i] IS NULL
                    FOR i IN [4, 5, 23, 24, 32, 33, 35, 36, 38, 39, 40, 50]]
            ) THEN 'bad_number'
            WHEN fields[30] IS NULL OR fields[34] IS NULL OR fields[14] IS NULL OR fields[45] IS NULL
                THEN 'missing_key'
            WHEN ordered_at IS NULL THEN 'bad_date' END AS reason
FROM {{dated_records}}
WHERE reason IS NOT NULL
