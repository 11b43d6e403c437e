WITH records AS {{dated_records}}
SELECT 'order_date' AS column_name,
       count(ordered_at) AS parsed,
       count(fields[29]) - count(ordered_at) AS unparsed,
       count(*) - count(fields[29]) AS nulls,
       min(ordered_at)::DATE AS min_date,
       max(ordered_at)::DATE AS max_date
FROM records
UNION ALL
SELECT 'shipping_date',
       count(shipped_at),
       count(fields[52]) - count(shipped_at),
       count(*) - count(fields[52]),
       min(shipped_at)::DATE,
       max(shipped_at)::DATE
FROM records
