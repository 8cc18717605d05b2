WITH {feed_typed},
cells AS (
    SELECT window_start, city,
           arg_max(consumption, struct_pack(r := run_id, b := batch_id, c := consumption)) AS c
    FROM feed WHERE city IN (SELECT city FROM dashboard) GROUP BY window_start, city
)
SELECT window_start,
       max(c) FILTER (WHERE city = 'Quebranta') AS quebranta,
       max(c) FILTER (WHERE city = 'Lumbrera') AS lumbrera,
       max(c) FILTER (WHERE city = 'Sauce Verde') AS sauce_verde
FROM cells GROUP BY window_start
