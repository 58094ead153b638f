-- Seeded stand-in attendance per known city keyword.
SELECT cityid, keyword,
  CAST(('0x' || substr(md5('42:' || cityid || ':' || keyword), 1, 8))::BIGINT % 10000 AS BIGINT) AS attendance
FROM known_kw
