WITH {readings}, {clean},
used AS (SELECT * FROM clean WHERE consumption_kwh IS NOT NULL),
starts AS (SELECT DISTINCT city, date_trunc('minute', event_time) AS peak_start FROM used),
spans AS (
    SELECT s.city, s.peak_start, round(CAST(sum(CAST(consumption_kwh AS DECIMAL(38, 12))) AS DOUBLE), 6) AS peak_kwh,
           count(DISTINCT meter_id) AS n_meters
    FROM starts s JOIN used u ON u.city = s.city AND u.event_time >= peak_start AND u.event_time < peak_start + INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT city, CAST(peak_start AS DATE) AS day, peak_start, peak_kwh, n_meters FROM spans
QUALIFY row_number() OVER (PARTITION BY city, CAST(peak_start AS DATE) ORDER BY peak_kwh DESC, peak_start) = 1
