-- Current city dictionary: the latest line per id.
SELECT id, name, latitude, longitude, area
FROM cities
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
