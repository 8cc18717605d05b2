WITH {feed_typed}
SELECT city, lat, lon, window_start, consumption FROM feed
