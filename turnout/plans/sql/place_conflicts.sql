-- Venues landed with differing names or coordinates.
SELECT place_id, count(*) AS row_count,
       count(DISTINCT {'a': latitude, 'b': longitude}) AS positions,
       count(DISTINCT {'n': name}) AS names
FROM places GROUP BY place_id
HAVING count(DISTINCT {'n': name, 'a': latitude, 'b': longitude}) > 1
