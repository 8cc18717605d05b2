WITH {readings}
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       city, count(*) AS n_readings, CAST(sum(CAST(consumption_kwh AS DECIMAL(38, 12))) AS DOUBLE) / count(consumption_kwh) AS avg_consumption,
       CAST(sum(CAST(lat AS DECIMAL(38, 12))) AS DOUBLE) / count(lat) AS avg_lat, CAST(sum(CAST(lon AS DECIMAL(38, 12))) AS DOUBLE) / count(lon) AS avg_lon
FROM readings WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
