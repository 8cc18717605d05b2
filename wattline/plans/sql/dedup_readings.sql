WITH {readings}
SELECT meter_id, event_time, city, consumption_kwh, lat, lon, count(*) AS copies
FROM readings WHERE NOT corrupt AND event_time IS NOT NULL AND meter_id IS NOT NULL
GROUP BY ALL
