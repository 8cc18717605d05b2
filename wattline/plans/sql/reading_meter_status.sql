WITH {readings},
beats AS (
    SELECT regexp_replace(json_extract_string(j, '$.meter_id'), '^MTR-', '') AS meter, json_extract_string(j, '$.status') AS status,
           try_strptime(json_extract_string(j, '$.ts'), '%Y-%m-%d %H:%M:%S') AS status_time, kafka_partition, kafka_offset
    FROM valid
    WHERE topic = 'meter_status' AND json_type(j) = 'OBJECT' AND json_type(j, '$.status') = 'VARCHAR' AND json_type(j, '$.ts') = 'VARCHAR'
      AND json_type(j, '$.meter_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND regexp_full_match(json_extract_string(j, '$.ts'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
),
latest AS (
    SELECT DISTINCT ON (meter, status_time) * FROM beats WHERE status_time IS NOT NULL
    ORDER BY meter, status_time, kafka_partition DESC, kafka_offset DESC
)
SELECT r.topic, r.kafka_partition, r.kafka_offset, r.meter_id, r.event_time, r.consumption_kwh, b.status, b.status_time
FROM readings r ASOF LEFT JOIN latest b ON regexp_replace(r.meter_id, '^MTR-', '') = b.meter AND r.event_time >= b.status_time
WHERE r.event_time IS NOT NULL AND r.meter_id IS NOT NULL
