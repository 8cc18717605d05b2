WITH positions AS (
    SELECT topic, value, kafka_partition, kafka_offset, min(broker_time) AS t0, max(broker_time) AS t1
    FROM meter_records WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT topic, value, count(*) AS n_positions, min(kafka_offset) AS first_offset,
       CAST(floor((epoch_us(max(t1)) - epoch_us(min(t0))) / 1000) AS BIGINT) AS span_ms
FROM positions GROUP BY topic, value HAVING count(*) >= 2
