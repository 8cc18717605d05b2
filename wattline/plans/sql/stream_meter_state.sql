WITH {readings}
SELECT meter_id, event_time, broker_time, city, consumption_kwh, lat, lon
FROM readings WHERE event_time IS NOT NULL AND meter_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id
                           ORDER BY event_time DESC, broker_time DESC, topic DESC, kafka_partition DESC, kafka_offset DESC) = 1
