SELECT topic, kafka_partition, kafka_offset, broker_time, record_key, value
FROM meter_records WHERE topic IN ('consumo_quebranta', 'consumo_lumbrera')
