WITH routed AS (
    SELECT *, 'consumo_' || lower(city) AS topic,
           CASE WHEN isfinite(consumption_kwh) THEN consumption_kwh END AS kwh
    FROM meter_samples
    WHERE city IS NOT NULL AND reading_time IS NOT NULL
),
samples AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, date_trunc('second', timezone('UTC', reading_time))) AS window_start,
           city, kwh, location.lat AS lat, location.lon AS lon
    FROM routed WHERE topic IN ('consumo_quebranta', 'consumo_lumbrera')
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, city, count(*) AS n_readings,
       CAST(sum(CAST(kwh AS DECIMAL(38, 12))) AS DOUBLE) / count(kwh) AS avg_consumption,
       CAST(sum(CAST(lat AS DECIMAL(38, 12))) AS DOUBLE) / count(lat) AS avg_lat,
       CAST(sum(CAST(lon AS DECIMAL(38, 12))) AS DOUBLE) / count(lon) AS avg_lon
FROM samples GROUP BY 1, 2, 3
