SELECT meter_id, reading_time, city, topic, reason FROM (
    SELECT meter_id, reading_time, city, 'consumo_' || lower(city) AS topic,
           CASE WHEN city IS NULL THEN 'no_city'
                WHEN NOT regexp_full_match('consumo_' || lower(city), '[A-Za-z0-9._-]+')
                  OR length('consumo_' || lower(city)) > 249 THEN 'illegal_topic' END AS reason
    FROM meter_samples)
WHERE reason IS NOT NULL
