WITH {readings},
usable AS (SELECT * FROM readings WHERE meter_id IS NOT NULL AND consumption_kwh IS NOT NULL),
med AS (SELECT meter_id, median(consumption_kwh) AS med FROM usable GROUP BY meter_id),
mad AS (SELECT u.meter_id, median(abs(u.consumption_kwh - m.med)) AS mad
        FROM usable u JOIN med m USING (meter_id) GROUP BY u.meter_id),
scored AS (
    SELECT u.kafka_partition, u.kafka_offset, u.meter_id, u.event_time, u.consumption_kwh, m.med,
           CASE WHEN d.mad <> 0 THEN (u.consumption_kwh - m.med) / (1.4826 * d.mad) END AS score
    FROM usable u JOIN med m USING (meter_id) JOIN mad d USING (meter_id)
)
SELECT * FROM scored WHERE abs(score) > 3.5
