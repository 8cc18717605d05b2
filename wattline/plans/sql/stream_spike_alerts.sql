WITH {feed_typed},
alerts AS (
    SELECT run_id, batch_id, window_start, city, consumption,
           'Alerta: ' || city || ' - Consumo: ' || printf('%.2f', consumption) || ' kWh' AS text
    FROM feed WHERE consumption > 3.0
)
SELECT DISTINCT ON (run_id, batch_id, window_start, city) * FROM alerts
ORDER BY run_id, batch_id, window_start, city, consumption
