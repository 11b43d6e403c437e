SELECT fields[1] AS type,
       ints[2] AS days_for_shipping_real,
       ints[3] AS days_for_shipment_scheduled,
       doubles[4] AS benefit_per_order,
       doubles[5] AS sales_per_customer,
       fields[6] AS delivery_status,
       ints[7] AS late_delivery_risk,
       bigints[8] AS category_id,
       fields[9] AS category_name,
       fields[10] AS customer_city,
       fields[11] AS customer_country,
       fields[12] AS customer_email,
       fields[13] AS customer_fname,
       bigints[14] AS customer_id,
       fields[15] AS customer_lname,
       fields[16] AS customer_password,
       fields[17] AS customer_segment,
       fields[18] AS customer_state,
       fields[19] AS customer_street,
       ints[20] AS customer_zipcode,
       bigints[21] AS department_id,
       fields[22] AS department_name,
       doubles[23] AS latitude,
       doubles[24] AS longitude,
       fields[25] AS market,
       fields[26] AS order_city,
       fields[27] AS order_country,
       bigints[28] AS order_customer_id,
       fields[29] AS order_date,
       bigints[30] AS order_id,
       bigints[31] AS order_item_cardprod_id,
       doubles[32] AS order_item_discount,
       doubles[33] AS order_item_discount_rate,
       bigints[34] AS order_item_id,
       doubles[35] AS order_item_product_price,
       doubles[36] AS order_item_profit_ratio,
       ints[37] AS order_item_quantity,
       doubles[38] AS sales,
       doubles[39] AS order_item_total,
       doubles[40] AS order_profit_per_order,
       fields[41] AS order_region,
       fields[42] AS order_state,
       fields[43] AS order_status,
       ints[44] AS order_zipcode,
       bigints[45] AS product_card_id,
       bigints[46] AS product_category_id,
       fields[47] AS product_description,
       fields[48] AS product_image,
       fields[49] AS product_name,
       doubles[50] AS product_price,
       ints[51] AS product_status,
       fields[52] AS shipping_date,
       fields[53] AS shipping_mode
FROM {{extract_records}}
