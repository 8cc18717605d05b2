WITH {feed_typed}
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY run_id, batch_id, window_start NULLS FIRST, consumption) AS seq,
       run_id, batch_id, window_start, consumption
FROM feed WHERE city IN (SELECT city FROM dashboard)
