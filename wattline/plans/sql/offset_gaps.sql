WITH offsets AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM meter_records),
paired AS (
    SELECT *, lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS prev
    FROM offsets
)
SELECT topic, kafka_partition, prev + 1 AS gap_start, kafka_offset - 1 AS gap_end,
       kafka_offset - prev - 1 AS missing
FROM paired WHERE kafka_offset - prev > 1
