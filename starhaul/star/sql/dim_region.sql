SELECT ('0x' || md5(concat(md5(market), '|', md5(region)))[:13])::BIGINT + 1 AS region_id, *
FROM (SELECT DISTINCT market, order_region AS region FROM staged_lines)
