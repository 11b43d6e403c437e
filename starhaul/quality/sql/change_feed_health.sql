SELECT arrived_at::DATE AS arrived_on,
       count(*) AS changes,
       sum(deliveries - 1)::BIGINT AS redeliveries,
       count(*) FILTER (stale) AS stale_changes,
       avg(date_diff('minute', changed_at, arrived_at)) AS mean_delay_minutes,
       max(date_diff('minute', changed_at, arrived_at)) AS max_delay_minutes
FROM (
    SELECT *,
           EXISTS (
               SELECT 1
               FROM line_changes AS other
               WHERE other.order_item_id = own.order_item_id
                   AND other.arrived_at::DATE < own.arrived_at::DATE
                   AND (other.changed_at, other.change_id) > (own.changed_at, own.change_id)
           ) AS stale
    FROM (
        SELECT change_id, order_item_id, changed_at, arrived_at, count(*) AS deliveries
        FROM line_changes
        GROUP BY ALL
    ) AS own
)
GROUP BY 1
