WITH {readings}
SELECT topic, kafka_partition, kafka_offset, event_time, meter_id, city, consumption_kwh, lat, lon, corrupt
FROM readings
