SELECT DISTINCT ordered_at::DATE AS full_date,
       year(ordered_at)::INTEGER AS year,
       quarter(ordered_at)::INTEGER AS quarter,
       month(ordered_at)::INTEGER AS month,
       day(ordered_at)::INTEGER AS day
FROM {{timed_lines}}
WHERE ordered_at IS NOT NULL
