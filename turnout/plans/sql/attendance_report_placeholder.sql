-- The flagship report with seeded stand-in attendance for keywords of known cities.
WITH pairs AS (
  SELECT r.rid, r.keyword,
    CASE WHEN r.cityid IN (SELECT id FROM cur_cities)
         THEN ('0x' || substr(md5('42:' || r.cityid || ':' || r.keyword), 1, 8))::BIGINT % 10000
         ELSE 0 END AS att
  FROM row_kw r
), g AS (
  SELECT rid, CAST(sum(att) AS BIGINT) AS total,
         list({'keyword': keyword, 'attendance': CAST(att AS BIGINT)} ORDER BY att DESC, keyword ASC) AS lst
  FROM pairs GROUP BY rid
)
SELECT r.cityid, r.date, coalesce(g.total, 0) AS total_attendance, coalesce(g.lst, []) AS attendance
FROM resolved r LEFT JOIN g ON g.rid = r.rid
