WITH {feed_typed}
SELECT run_id, batch_id, count(*) AS n_lines, count(*) FILTER (WHERE value IS NULL) AS n_null_lines,
       count(DISTINCT window_start) AS n_windows, min(window_start) AS oldest_window,
       max(window_start) AS newest_window,
       CAST(floor((epoch_us(max(window_start)) - epoch_us(min(window_start))) / 60000000) AS BIGINT) AS lag_minutes
FROM feed_typed GROUP BY run_id, batch_id
