WITH {readings},
daily AS (
    SELECT canonical AS city, CAST(event_time AS DATE) AS day, CAST(sum(CAST(consumption_kwh AS DECIMAL(38, 12))) AS DOUBLE) AS total_kwh
    FROM zoned WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT day, city, total_kwh, CAST(dense_rank() OVER (PARTITION BY day ORDER BY total_kwh DESC) AS INTEGER) AS rank,
       total_kwh / CAST(sum(CAST(total_kwh AS DECIMAL(38, 12))) OVER (PARTITION BY day) AS DOUBLE) AS share
FROM daily WHERE total_kwh IS NOT NULL
