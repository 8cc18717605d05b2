WITH {readings},
windows AS (
    SELECT date_trunc('minute', event_time) AS window_start, canonical AS city,
           CAST(sum(CAST(consumption_kwh AS DECIMAL(38, 12))) AS DOUBLE) / count(*) AS avg_consumption
    FROM zoned WHERE event_time IS NOT NULL AND consumption_kwh IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT w.window_start, w.city, w.avg_consumption, median(b.avg_consumption) AS baseline, count(*) AS n_baseline
    FROM windows w JOIN windows b ON b.city = w.city AND b.window_start < w.window_start AND b.window_start >= w.window_start - INTERVAL 1 HOUR
    WHERE w.window_start + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM readings)
    GROUP BY ALL
)
SELECT * FROM judged WHERE n_baseline >= 10 AND avg_consumption > 0.1 AND avg_consumption > 1.5 * baseline
