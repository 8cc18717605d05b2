WITH {readings}, {clean},
hours AS (
    SELECT meter_id, CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS hour_start,
           CAST(sum(CAST(consumption_kwh AS DECIMAL(38, 12))) AS DOUBLE) / count(*) AS kwh, count(*) AS n_readings
    FROM clean WHERE consumption_kwh IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT *, lead(hour_start) OVER w AS next_start, lead(kwh) OVER w AS next_kwh,
           date_diff('hour', hour_start, lead(hour_start) OVER w) AS apart
    FROM hours WINDOW w AS (PARTITION BY meter_id ORDER BY hour_start)
)
SELECT meter_id, hour_start, kwh, n_readings, false AS estimated FROM hours
UNION ALL
SELECT meter_id, hour_start + INTERVAL 1 HOUR * k, kwh + (next_kwh - kwh) * k / apart, 0, true
FROM pairs, range(1, 25) AS steps(k) WHERE apart BETWEEN 2 AND 25 AND k < apart
