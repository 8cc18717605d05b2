-- Archived feed lines split on ', ' into typed positional fields.
feed_typed AS (
    SELECT run_id, batch_id, value, f,
           CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS window_start,
           f[2] AS city,
           CASE WHEN regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS consumption,
           CASE WHEN regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(f[5] AS DOUBLE)) THEN TRY_CAST(f[5] AS DOUBLE) END AS lon,
           CAST(len(f) AS INTEGER) AS n_fields
    FROM (SELECT run_id, batch_id, value, string_split(value, ', ') AS f FROM feed_archive)
),
feed AS (
    SELECT run_id, batch_id, window_start, city, consumption, lat, lon
    FROM feed_typed
    WHERE value IS NOT NULL AND consumption IS NOT NULL AND consumption > 0.1
),
dashboard AS (
    SELECT city FROM city_zones WHERE on_dashboard
)
