-- Place and event requests per city and kind, numbered by keyword then chunk into batches of 50.
WITH pr AS (
  SELECT k.cityid, 'place' AS kind, k.keyword, 0 AS chunk_no
  FROM city_kw k JOIN cur_cities c ON c.id = k.cityid
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.radius_m IS NOT NULL
), er AS (
  SELECT DISTINCT cityid, 'event' AS kind, keyword, CAST((rank - 1) // 50 AS INTEGER) AS chunk_no FROM kept
), u AS (
  SELECT * FROM pr UNION ALL SELECT * FROM er
), n AS (
  SELECT *, row_number() OVER (PARTITION BY cityid, kind ORDER BY keyword, chunk_no) - 1 AS i FROM u
)
SELECT cityid, kind, keyword, CAST(chunk_no AS INTEGER) AS chunk_no,
  CAST(i // 50 AS INTEGER) AS batch_no, CAST(i % 50 AS INTEGER) AS slot
FROM n
