-- People whose risk tier with on-time approved requests only (ingested
-- within 30 days of being made) differs from the tier with all requests.
WITH on_time AS (
    SELECT DISTINCT order_id, order_item_id FROM return_requests
    WHERE lower(trim(return_status)) = 'approved'
      AND ingested_at <= requested_at + INTERVAL 30 DAY),
p AS (
    SELECT d.customer_unique_id, count(*) AS total_orders,
           sum(CASE WHEN d.order_status IN ('canceled', 'unavailable')
                      OR o.order_id IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS returns_on_time,
           sum(d.is_returned)::BIGINT AS returns_final
    FROM order_details d
    LEFT JOIN on_time o ON o.order_id = d.order_id AND o.order_item_id = d.order_item_id
    WHERE d.customer_unique_id IS NOT NULL
    GROUP BY 1),
t AS (
    SELECT *, returns_final - returns_on_time AS late_returns,
           CASE WHEN returns_on_time >= total_orders * 0.7 THEN 'High Risk'
                WHEN returns_on_time >= total_orders * 0.4 THEN 'Medium Risk'
                ELSE 'Low Risk' END AS risk_tier_on_time,
           CASE WHEN returns_final >= total_orders * 0.7 THEN 'High Risk'
                WHEN returns_final >= total_orders * 0.4 THEN 'Medium Risk'
                ELSE 'Low Risk' END AS risk_tier_final
    FROM p)
SELECT * FROM t WHERE risk_tier_on_time <> risk_tier_final
ORDER BY customer_unique_id
