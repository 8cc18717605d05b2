WITH {feed_typed}
SELECT run_id, batch_id, window_start, city, consumption,
       'Alerta: ' || city || ' - Consumo: ' || printf('%.2f', consumption) || ' kWh' AS text
FROM feed WHERE consumption > 3.0
