-- The flagship report with attendance from venue tables, one row per activity row.
WITH pairs AS (
  SELECT r.rid, r.keyword, coalesce(a.attendance, 0) AS att
  FROM row_kw r LEFT JOIN kw_att a ON a.cityid = r.cityid AND a.keyword = r.keyword
), g AS (
  SELECT rid, CAST(sum(att) AS BIGINT) AS total,
         list({'keyword': keyword, 'attendance': CAST(att AS BIGINT)} ORDER BY att DESC, keyword ASC) AS lst
  FROM pairs GROUP BY rid
)
SELECT r.cityid, r.date, coalesce(g.total, 0) AS total_attendance, coalesce(g.lst, []) AS attendance
FROM resolved r LEFT JOIN g ON g.rid = r.rid
