WITH {feed_typed},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start, city
                                 ORDER BY run_id DESC, batch_id DESC, consumption DESC, lat DESC, lon DESC) AS rn,
           count(DISTINCT CAST(run_id AS VARCHAR) || ':' || CAST(batch_id AS VARCHAR))
               OVER (PARTITION BY window_start, city) AS revisions
    FROM feed WHERE window_start IS NOT NULL
)
SELECT window_start, city, run_id, batch_id, consumption, lat, lon, revisions FROM ranked WHERE rn = 1
