-- Subscribed records decoded as UTF-8 (each invalid sequence, taken as its longest
-- valid prefix or a single byte, becomes U+FFFD) and parsed as readings.
decoded AS (
    SELECT topic, kafka_partition, kafka_offset, broker_time, record_key, value,
           CASE WHEN value IS NULL THEN NULL
                WHEN try(decode(value)) IS NOT NULL THEN decode(value)
                ELSE decode(unhex(array_to_string(list_transform(
                         regexp_extract_all(hex(value), '[0-7][0-9A-F]|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]([89AB][0-9A-F])?|F[1-3][89AB][0-9A-F]([89AB][0-9A-F])?|F48[0-9A-F]([89AB][0-9A-F])?|..'),
                         lambda t: CASE WHEN regexp_full_match(t, '[0-7][0-9A-F]|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), '')))
           END AS payload
    FROM meter_records
),
valid AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM decoded
),
typed AS (
    SELECT *,
           coalesce(json_type(j) = 'OBJECT', false) AS is_object,
           json_type(j, '$.timestamp') AS t_ts,
           json_type(j, '$.consumption_kWh') AS t_kwh,
           json_type(j, '$.meter_id') AS t_meter,
           json_type(j, '$.location') AS t_loc,
           json_type(j, '$.location.lat') AS t_lat,
           json_type(j, '$.location.lon') AS t_lon,
           json_type(j, '$.city') AS t_city
    FROM valid
),
fields AS (
    SELECT topic, kafka_partition, kafka_offset, broker_time, record_key, value, payload,
           CASE WHEN is_object AND t_ts = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS ts_text,
           CASE WHEN is_object AND t_kwh IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$.consumption_kWh') AS DOUBLE) END AS kwh,
           CASE WHEN NOT is_object OR t_meter IS NULL OR t_meter = 'NULL' THEN NULL
                WHEN t_meter = 'VARCHAR' THEN json_extract_string(j, '$.meter_id')
                ELSE CAST(json_extract(j, '$.meter_id') AS VARCHAR) END AS meter_id,
           CASE WHEN is_object AND t_loc = 'OBJECT' AND t_lat IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$.location.lat') AS DOUBLE) END AS lat,
           CASE WHEN is_object AND t_loc = 'OBJECT' AND t_lon IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$.location.lon') AS DOUBLE) END AS lon,
           CASE WHEN NOT is_object OR t_city IS NULL OR t_city = 'NULL' THEN NULL
                WHEN t_city = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
           value IS NOT NULL AND (
               NOT is_object
               OR coalesce(t_city NOT IN ('VARCHAR', 'NULL'), false)
               OR coalesce(t_kwh NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
               OR coalesce(t_loc NOT IN ('OBJECT', 'NULL'), false)
               OR (t_loc = 'OBJECT' AND coalesce(t_lat NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false))
               OR (t_loc = 'OBJECT' AND coalesce(t_lon NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false))
           ) AS corrupt
    FROM typed
),
all_readings AS (
    SELECT topic, kafka_partition, kafka_offset, broker_time, record_key, value, payload,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text
                                                 ELSE ts_text || 'Z' END AS TIMESTAMPTZ)) END AS event_time,
           meter_id, city,
           CASE WHEN isfinite(kwh) THEN kwh END AS consumption_kwh,
           lat, lon, corrupt
    FROM fields
),
readings AS (
    SELECT * FROM all_readings WHERE topic IN ('consumo_quebranta', 'consumo_lumbrera')
),
zones AS (
    SELECT city AS canonical, topic AS zone_topic, lat_min, lat_max, lon_min, lon_max,
           lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS zone_key
    FROM city_zones
),
zoned AS (
    SELECT r.*, z.canonical, z.zone_topic, z.lat_min, z.lat_max, z.lon_min, z.lon_max
    FROM readings r JOIN zones z
      ON lower(regexp_replace(nfc_normalize(r.city), '^\s+|\s+$', '', 'g')) = z.zone_key
)
