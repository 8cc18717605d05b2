WITH {readings}
SELECT topic, kafka_partition, kafka_offset, payload FROM decoded
WHERE topic IN ('consumo_quebranta', 'consumo_lumbrera')
