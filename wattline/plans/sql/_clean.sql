-- Usable readings with city, meter id and position repaired, each distinct one once.
clean AS (
    SELECT regexp_replace(meter_id, '^MTR-', '') AS meter_id, event_time, canonical AS city, consumption_kwh,
           CASE WHEN lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max THEN lat
                WHEN lon BETWEEN lat_min AND lat_max AND lat BETWEEN lon_min AND lon_max THEN lon END AS lat,
           CASE WHEN lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max THEN lon
                WHEN lon BETWEEN lat_min AND lat_max AND lat BETWEEN lon_min AND lon_max THEN lat END AS lon,
           count(*) AS copies
    FROM zoned WHERE NOT corrupt AND event_time IS NOT NULL AND meter_id IS NOT NULL
    GROUP BY ALL
)
