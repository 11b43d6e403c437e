SELECT row_number() OVER (ORDER BY round(revenue, 2) DESC NULLS FIRST, market, region)::INTEGER AS position, *
FROM {{region_performance}}
ORDER BY position
LIMIT 10
