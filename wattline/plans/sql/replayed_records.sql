SELECT topic, kafka_partition, kafka_offset, count(*) AS copies
FROM meter_records GROUP BY 1, 2, 3 HAVING count(*) > 1
