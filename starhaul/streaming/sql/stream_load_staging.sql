SELECT file_name, count(*) AS records, count(DISTINCT bigints[30]) AS orders,
       count(*) - count(ordered_at) AS bad_dates, sum(doubles[38]::DECIMAL(18, 6))::DOUBLE AS total_sales
FROM {{dated_records}}
GROUP BY file_name
