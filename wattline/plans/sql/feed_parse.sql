WITH {feed_typed}
SELECT run_id, batch_id, window_start, city, consumption, lat, lon, n_fields
FROM feed_typed WHERE value IS NOT NULL
