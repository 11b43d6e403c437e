SELECT ('0x' || md5(concat(md5(shipping_mode), '|', md5(delivery_status)))[:13])::BIGINT + 1 AS shipping_id, *
FROM (
    SELECT shipping_mode, delivery_status,
           days_for_shipment_scheduled AS scheduled_days, days_for_shipping_real AS actual_days
    FROM staged_lines
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY shipping_mode, delivery_status
        ORDER BY count(*) DESC, scheduled_days NULLS LAST, actual_days NULLS LAST
    ) = 1
)
