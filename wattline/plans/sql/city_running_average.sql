WITH {feed_typed}
SELECT city,
       row_number() OVER w AS seq, window_start, consumption,
       CAST(sum(CAST(consumption AS DECIMAL(38, 12))) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / row_number() OVER w AS running_avg
FROM feed WHERE city IN (SELECT city FROM dashboard)
WINDOW w AS (PARTITION BY city ORDER BY run_id, batch_id, window_start NULLS FIRST, consumption)
