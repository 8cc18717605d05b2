WITH {readings}, {clean}
SELECT * FROM clean
