WITH {readings}, {replay},
per_batch AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, city, slice, count(*) AS n,
           sum(CAST(consumption_kwh AS DECIMAL(38, 12))) AS s_kwh, count(consumption_kwh) AS n_kwh,
           sum(CAST(lat AS DECIMAL(38, 12))) AS s_lat, count(lat) AS n_lat,
           sum(CAST(lon AS DECIMAL(38, 12))) AS s_lon, count(lon) AS n_lon
    FROM sliced WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
),
running AS (
    SELECT window_start, city, slice,
           sum(n) OVER w AS n, sum(s_kwh) OVER w AS s_kwh, sum(n_kwh) OVER w AS n_kwh,
           sum(s_lat) OVER w AS s_lat, sum(n_lat) OVER w AS n_lat, sum(s_lon) OVER w AS s_lon, sum(n_lon) OVER w AS n_lon
    FROM per_batch
    WINDOW w AS (PARTITION BY window_start, city ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT CAST(slice AS BIGINT) AS batch, window_start, city, CAST(n AS BIGINT) AS n_readings,
       CAST(s_kwh AS DOUBLE) / NULLIF(n_kwh, 0) AS avg_consumption,
       CAST(s_lat AS DOUBLE) / NULLIF(n_lat, 0) AS avg_lat,
       CAST(s_lon AS DOUBLE) / NULLIF(n_lon, 0) AS avg_lon
FROM running
