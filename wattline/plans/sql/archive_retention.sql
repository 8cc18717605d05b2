WITH {feed_typed},
latest AS (
    SELECT DISTINCT ON (window_start, city) window_start, city, consumption, lat, lon FROM feed WHERE window_start IS NOT NULL
    ORDER BY window_start, city, run_id DESC, batch_id DESC, consumption DESC, lat DESC, lon DESC
),
placed AS (
    SELECT *, CASE WHEN date_trunc('day', window_start) + INTERVAL 1 DAY <= (SELECT max(window_start) FROM latest) - INTERVAL 1 DAY THEN 'day'
                   WHEN date_trunc('hour', window_start) + INTERVAL 1 HOUR <= (SELECT max(window_start) FROM latest) - INTERVAL 6 HOUR THEN 'hour'
                   ELSE 'minute' END AS resolution
    FROM latest
)
SELECT resolution, CAST(date_trunc(resolution, window_start) AS TIMESTAMP) AS period_start, city, count(*) AS n_windows,
       avg(consumption) AS avg_consumption, max(consumption) AS max_consumption, avg(lat) AS avg_lat, avg(lon) AS avg_lon
FROM placed GROUP BY ALL
