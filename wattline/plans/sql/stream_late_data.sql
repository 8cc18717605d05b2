WITH {readings}, {replay},
timed AS (SELECT * FROM sliced WHERE event_time IS NOT NULL),
batch_max AS (
    SELECT b.slice, max(t.event_time) AS m
    FROM range(24) b(slice) LEFT JOIN timed t ON t.slice = b.slice GROUP BY b.slice
),
marks AS (
    SELECT slice, max(m) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 1 MINUTE AS w
    FROM batch_max
),
flagged AS (
    SELECT t.*, coalesce(time_bucket(INTERVAL 1 MINUTE, t.event_time) + INTERVAL 1 MINUTE <= k.w, false) AS dropped
    FROM timed t LEFT JOIN marks k ON k.slice = t.slice - 2
)
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, city,
       count(*) FILTER (WHERE NOT dropped) AS n_readings, count(*) FILTER (WHERE dropped) AS n_dropped,
       CAST(sum(CAST(consumption_kwh AS DECIMAL(38, 12))) FILTER (WHERE NOT dropped) AS DOUBLE)
           / NULLIF(count(consumption_kwh) FILTER (WHERE NOT dropped), 0) AS avg_consumption,
       CAST(sum(CAST(lat AS DECIMAL(38, 12))) FILTER (WHERE NOT dropped) AS DOUBLE)
           / NULLIF(count(lat) FILTER (WHERE NOT dropped), 0) AS avg_lat,
       CAST(sum(CAST(lon AS DECIMAL(38, 12))) FILTER (WHERE NOT dropped) AS DOUBLE)
           / NULLIF(count(lon) FILTER (WHERE NOT dropped), 0) AS avg_lon
FROM flagged GROUP BY 1, 2
