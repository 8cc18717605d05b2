WITH {feed_typed}
SELECT city, date_trunc('hour', window_start) AS hour, count(*) AS n_alerts,
       count(DISTINCT window_start) AS n_windows, max(consumption) AS max_consumption
FROM feed WHERE consumption > 3.0 AND window_start IS NOT NULL
GROUP BY 1, 2
