WITH {readings}
SELECT kafka_partition, kafka_offset, topic, meter_id, canonical, lat, lon
FROM zoned
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND NOT (lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max)
