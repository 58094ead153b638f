-- Matched and kept venues per known city keyword.
SELECT k.cityid, k.keyword, coalesce(m.n, 0) AS matched, least(coalesce(m.n, 0), 50) AS kept
FROM known_kw k LEFT JOIN (SELECT cityid, keyword, count(*) AS n FROM matches GROUP BY 1, 2) m
  ON m.cityid = k.cityid AND m.keyword = k.keyword
