-- Every High Risk person with their place and quartile by refund taken.
SELECT customer_unique_id, total_refund_taken,
       row_number() OVER w AS refund_position,
       ntile(4) OVER w AS refund_quartile
FROM fraud_analysis
WHERE fraud_flag = 'High Risk'
WINDOW w AS (ORDER BY total_refund_taken DESC, customer_unique_id)
