-- Dates and attendance per city keyword.
SELECT k.cityid, k.keyword, count(DISTINCT k.date) AS dates,
       CAST(coalesce(max(a.attendance), 0) AS BIGINT) AS attendance
FROM row_kw k LEFT JOIN kw_att a ON a.cityid = k.cityid AND a.keyword = k.keyword
GROUP BY k.cityid, k.keyword
