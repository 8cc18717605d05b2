WITH {feed_typed},
uniq AS (
    SELECT DISTINCT ON (run_id, batch_id, window_start, city) run_id, batch_id, window_start, city, consumption
    FROM feed WHERE city IN (SELECT city FROM dashboard)
    ORDER BY run_id, batch_id, window_start, city, consumption
)
SELECT city, count(*) AS n_values,
       CAST(sum(CAST(consumption AS DECIMAL(38, 12))) AS DOUBLE) / count(consumption) AS avg_consumption
FROM uniq GROUP BY city
