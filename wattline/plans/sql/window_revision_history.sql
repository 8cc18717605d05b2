WITH {feed_typed},
uniq AS (
    SELECT DISTINCT run_id, batch_id, window_start, city, consumption FROM feed WHERE window_start IS NOT NULL
)
SELECT window_start, city, count(*) AS revisions, count(DISTINCT run_id) AS runs,
       arg_min(consumption, struct_pack(r := run_id, b := batch_id, c := -consumption)) AS first_value,
       arg_max(consumption, struct_pack(r := run_id, b := batch_id, c := consumption)) AS last_value,
       max(consumption) - min(consumption) AS spread
FROM uniq GROUP BY window_start, city
