-- Refund loss under each return policy, alone and together.
WITH people AS (
  SELECT customer_unique_id FROM order_details WHERE customer_unique_id IS NOT NULL
  GROUP BY customer_unique_id HAVING count(DISTINCT order_id) >= 3 AND avg(is_returned) >= 0.5),
returned AS (
  SELECT refund_amount,
         [product_category ILIKE '%fashion%' OR product_category ILIKE '%cloth%',
          product_category ILIKE '%food%', coalesce(price >= 200, false),
          coalesce(seller_id IN (SELECT seller_id FROM seller_performance LIMIT 5), false),
          coalesce(month(order_date) = 11 AND days_to_return > 7, false),
          coalesce(customer_unique_id IN (SELECT customer_unique_id FROM people), false)] AS hit
  FROM order_details WHERE is_returned = 1),
policies AS (
  SELECT * FROM (VALUES (1, 'Fashion items'), (2, 'Food items'), (3, 'Items from R$200'),
    (4, 'Top five sellers'), (5, 'Festival window'), (6, 'Repeat returners'), (7, 'Any policy')) t(number, policy)),
marked AS (
  SELECT p.policy, r.refund_amount, CASE WHEN p.number = 7 THEN list_contains(r.hit, true) ELSE r.hit[p.number] END AS hit,
         p.number = 7 OR len(list_filter(r.hit, lambda x: x)) = 1 AS only_here
  FROM policies p LEFT JOIN returned r ON true)
SELECT policy, count(*) FILTER (hit) AS returns,
       coalesce(sum(refund_amount) FILTER (hit), 0) AS refund_loss,
       coalesce(sum(refund_amount) FILTER (hit AND only_here), 0) AS refund_only_here,
       round(100 * coalesce(sum(refund_amount) FILTER (hit), 0)::DOUBLE / nullif(sum(refund_amount), 0)::DOUBLE, 2) AS loss_share_pct
FROM marked GROUP BY policy
