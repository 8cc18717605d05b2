WITH records AS (
    SELECT * FROM meter_records WHERE topic IN ('consumo_quebranta', 'consumo_lumbrera')
),
stepped AS (
    SELECT *, CASE WHEN epoch_us(broker_time) - epoch_us(lag(broker_time) OVER w) <= 10000000 THEN 0 ELSE 1 END AS starts
    FROM records
    WINDOW w AS (PARTITION BY topic, record_key, value ORDER BY broker_time, kafka_offset)
),
grouped AS (
    SELECT *, sum(starts) OVER (PARTITION BY topic, record_key, value ORDER BY broker_time, kafka_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
    FROM stepped
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, record_key, value, chain ORDER BY kafka_offset, kafka_partition) AS rn
    FROM grouped
)
SELECT topic, kafka_partition, kafka_offset, broker_time, record_key, value FROM ranked WHERE rn = 1
