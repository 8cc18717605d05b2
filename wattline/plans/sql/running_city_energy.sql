WITH {readings},
minutes AS (
    SELECT canonical AS city, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, CAST(sum(CAST(consumption_kwh AS DECIMAL(38, 12))) AS DOUBLE) AS minute_kwh
    FROM zoned WHERE event_time IS NOT NULL AND consumption_kwh IS NOT NULL GROUP BY 1, 2
)
SELECT city, window_start, minute_kwh,
       CAST(sum(CAST(minute_kwh AS DECIMAL(38, 12))) OVER (PARTITION BY city, CAST(window_start AS DATE) ORDER BY window_start
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS day_to_date_kwh
FROM minutes
