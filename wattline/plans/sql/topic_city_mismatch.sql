WITH {readings}
SELECT r.topic, z.canonical, count(*) AS n_records
FROM all_readings r
JOIN city_zones t ON t.topic = r.topic
JOIN zones z ON lower(regexp_replace(nfc_normalize(r.city), '^\s+|\s+$', '', 'g')) = z.zone_key
WHERE z.canonical <> t.city
GROUP BY 1, 2
