-- Raw and repaired min and max days-to-return over distinct requests.
SELECT min(days_to_return) AS raw_min, max(days_to_return) AS raw_max,
       min(abs(days_to_return)) AS clean_min, max(abs(days_to_return)) AS clean_max,
       count(*) FILTER (WHERE days_to_return < 0) AS negatives
FROM (SELECT DISTINCT * FROM return_requests)
WHERE days_to_return IS NOT NULL
