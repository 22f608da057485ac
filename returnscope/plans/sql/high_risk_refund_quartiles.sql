-- High Risk people in four refund quartiles; the 20 who took the most refund.
SELECT * FROM (
    SELECT *, ntile(4) OVER (ORDER BY total_refund_taken DESC, customer_unique_id)::INTEGER
               AS refund_quartile
    FROM fraud_analysis
    WHERE fraud_flag = 'High Risk')
ORDER BY total_refund_taken DESC, customer_unique_id
LIMIT 20
