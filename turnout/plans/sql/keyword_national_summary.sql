-- Cities, activity rows and summed attendance per keyword.
WITH r AS (SELECT keyword, count(DISTINCT cityid) AS city_count, count(DISTINCT rid) AS row_count FROM row_kw GROUP BY keyword),
a AS (SELECT keyword, sum(attendance) AS attendance FROM kw_att GROUP BY keyword)
SELECT r.keyword, r.city_count, r.row_count, CAST(coalesce(a.attendance, 0) AS BIGINT) AS attendance
FROM r LEFT JOIN a ON a.keyword = r.keyword
