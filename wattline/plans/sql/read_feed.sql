WITH {feed_typed}
SELECT * FROM feed
