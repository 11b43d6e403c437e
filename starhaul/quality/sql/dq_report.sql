SELECT 'row_count' AS check_name, table_name, 'rows' AS subject, row_count AS observed,
       row_count > 0 AS passed
FROM {{dq_row_counts}}
UNION ALL SELECT 'nulls', *, null_count = 0 FROM {{dq_nulls}}
UNION ALL SELECT 'duplicates', *, duplicate_keys = 0 FROM {{dq_duplicates}}
UNION ALL SELECT 'business_rules', 'stored_facts', *, violations = 0 FROM {{dq_business_rules}}
