-- The table-sourced report exploded to one row per keyword with its rank.
WITH pairs AS (
  SELECT r.rid, r.cityid, r.date, r.keyword, CAST(coalesce(a.attendance, 0) AS BIGINT) AS attendance
  FROM row_kw r LEFT JOIN kw_att a ON a.cityid = r.cityid AND a.keyword = r.keyword
)
SELECT cityid, date, keyword, attendance,
       CAST(row_number() OVER (PARTITION BY rid ORDER BY attendance DESC, keyword ASC) AS INTEGER) AS rank
FROM pairs
