-- Subscribed records numbered into 24 broker-time slices (equal intervals, the last closed).
bounds AS (
    SELECT min(epoch_us(broker_time)) AS lo, max(epoch_us(broker_time)) AS hi FROM readings
),
sliced AS (
    SELECT r.*, CAST(least(floor((epoch_us(r.broker_time) - b.lo) * 24 / greatest(b.hi - b.lo, 1)), 23) AS INTEGER) AS slice
    FROM readings r, bounds b
)
