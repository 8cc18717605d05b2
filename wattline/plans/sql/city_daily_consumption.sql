WITH {readings}
SELECT canonical AS city, CAST(event_time AS DATE) AS day, count(*) AS n_readings,
       count(DISTINCT meter_id) AS n_meters, CAST(sum(CAST(consumption_kwh AS DECIMAL(38, 12))) AS DOUBLE) AS total_kwh, CAST(sum(CAST(consumption_kwh AS DECIMAL(38, 12))) AS DOUBLE) / count(consumption_kwh) AS avg_kwh
FROM zoned WHERE event_time IS NOT NULL GROUP BY 1, 2
