WITH {feed_typed}
SELECT run_id, batch_id, raw, reason FROM (
    SELECT run_id, batch_id, value AS raw,
           CASE WHEN value IS NULL THEN 'null_line'
                WHEN n_fields <> 5 THEN 'field_count'
                WHEN window_start IS NULL OR second(window_start) <> 0 THEN 'bad_time'
                WHEN consumption IS NULL OR lat IS NULL OR lon IS NULL THEN 'bad_number' END AS reason
    FROM feed_typed)
WHERE reason IS NOT NULL
