SELECT topic, date_trunc('minute', timezone('UTC', broker_time)) AS minute, count(*) AS n_records,
       coalesce(sum(coalesce(octet_length(value), 0)), 0) AS n_bytes,
       count(*) FILTER (WHERE value IS NULL) AS n_null
FROM meter_records GROUP BY 1, 2
