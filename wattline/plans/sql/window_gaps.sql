WITH {readings},
minutes AS (SELECT DISTINCT canonical AS city, time_bucket(INTERVAL 1 MINUTE, event_time) AS m FROM zoned WHERE event_time IS NOT NULL),
paired AS (SELECT city, m, lag(m) OVER (PARTITION BY city ORDER BY m) AS prev FROM minutes)
SELECT city, prev + INTERVAL 1 MINUTE AS gap_start, m - INTERVAL 1 MINUTE AS gap_end,
       CAST((epoch(m) - epoch(prev)) / 60 - 1 AS BIGINT) AS minutes
FROM paired WHERE m - prev > INTERVAL 1 MINUTE
