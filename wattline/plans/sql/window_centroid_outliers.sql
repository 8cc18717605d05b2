WITH {readings},
windows AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, city, count(*) AS n_readings,
           CAST(sum(CAST(lat AS DECIMAL(38, 12))) AS DOUBLE) / count(lat) AS avg_lat, CAST(sum(CAST(lon AS DECIMAL(38, 12))) AS DOUBLE) / count(lon) AS avg_lon
    FROM readings WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT w.window_start, w.city, z.canonical, w.n_readings, w.avg_lat, w.avg_lon
FROM windows w JOIN zones z ON lower(regexp_replace(nfc_normalize(w.city), '^\s+|\s+$', '', 'g')) = z.zone_key
WHERE w.avg_lat IS NOT NULL AND w.avg_lon IS NOT NULL
  AND NOT (w.avg_lat BETWEEN z.lat_min AND z.lat_max AND w.avg_lon BETWEEN z.lon_min AND z.lon_max)
