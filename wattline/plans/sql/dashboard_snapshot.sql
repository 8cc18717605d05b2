WITH {feed_typed},
stats AS (
    SELECT city, count(*) AS n, CAST(sum(CAST(consumption AS DECIMAL(38, 12))) AS DOUBLE) / count(consumption) AS a,
           arg_max(consumption, struct_pack(r := run_id, b := batch_id, w := window_start, c := consumption)) AS last_c,
           count(*) FILTER (WHERE consumption > 3) AS alerts
    FROM feed GROUP BY city
)
SELECT d.city, coalesce(s.n, 0) AS n_points, coalesce(s.a, 0.0) AS avg_consumption,
       printf('%.2f kWh', coalesce(s.a, 0.0)) AS label, s.last_c AS last_consumption,
       coalesce(s.alerts, 0) AS n_alerts
FROM dashboard d LEFT JOIN stats s ON s.city = d.city
