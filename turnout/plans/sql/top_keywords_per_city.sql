-- Ten keywords with the highest attendance per known city.
SELECT k.cityid, k.keyword, CAST(coalesce(a.attendance, 0) AS BIGINT) AS attendance,
  CAST(row_number() OVER (PARTITION BY k.cityid ORDER BY coalesce(a.attendance, 0) DESC, k.keyword) AS INTEGER) AS rank
FROM known_kw k LEFT JOIN kw_att a ON a.cityid = k.cityid AND a.keyword = k.keyword
QUALIFY rank <= 10
