WITH {feed_typed},
stats AS (SELECT city, count(*) AS n, CAST(sum(CAST(consumption AS DECIMAL(38, 12))) AS DOUBLE) / count(consumption) AS a FROM feed GROUP BY city)
SELECT d.city, coalesce(s.n, 0) AS n_values, coalesce(s.a, 0.0) AS avg_consumption,
       printf('%.2f kWh', coalesce(s.a, 0.0)) AS label
FROM dashboard d LEFT JOIN stats s ON s.city = d.city
