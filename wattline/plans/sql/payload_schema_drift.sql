WITH RECURSIVE {readings},
walk AS (
    SELECT row_number() OVER () AS record, topic, broker_time, CAST(NULL AS VARCHAR) AS path, j
    FROM valid WHERE json_type(j) = 'OBJECT'
    UNION ALL
    SELECT record, topic, broker_time, coalesce(path || '.', '') || key, json_extract(j, '$."' || key || '"')
    FROM (SELECT *, unnest(json_keys(j)) AS key FROM walk WHERE json_type(j) = 'OBJECT')
),
paths AS (
    SELECT DISTINCT record, topic, broker_time, path,
           CASE json_type(j) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type
    FROM walk WHERE path IS NOT NULL
)
SELECT topic, path, type, count(*) AS n_records, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       path IN ('timestamp', 'consumption_kWh', 'location', 'location.lat', 'location.lon', 'meter_id', 'city') AS in_schema
FROM paths GROUP BY topic, path, type
