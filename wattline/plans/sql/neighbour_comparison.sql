WITH {readings}, {clean},
sites AS (
    SELECT meter_id, city, avg_kwh, CAST(round(last.lat / 0.00001) AS BIGINT) AS x, CAST(round(last.lon / 0.00001) AS BIGINT) AS y
    FROM (SELECT meter_id, city, CAST(sum(CAST(consumption_kwh AS DECIMAL(38, 12))) AS DOUBLE) / count(*) AS avg_kwh,
                 max({'event_time': event_time, 'lat': lat, 'lon': lon}) AS last
          FROM clean WHERE consumption_kwh IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)
),
pairs AS (
    SELECT a.meter_id, a.city, b.meter_id AS near, b.avg_kwh AS near_kwh,
           row_number() OVER (PARTITION BY a.meter_id, a.city ORDER BY (a.x - b.x) ** 2 + (a.y - b.y) ** 2, b.meter_id) AS place
    FROM sites a JOIN sites b ON a.city = b.city AND a.meter_id <> b.meter_id
)
SELECT s.meter_id, s.city, s.avg_kwh, coalesce(list(near ORDER BY place) FILTER (place <= 10), []) AS neighbours,
       avg(near_kwh) FILTER (place <= 10) AS neighbour_kwh
FROM sites s LEFT JOIN pairs p ON s.meter_id = p.meter_id AND s.city = p.city
GROUP BY s.meter_id, s.city, s.avg_kwh
