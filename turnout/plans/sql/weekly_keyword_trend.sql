-- Cities and rows mentioning each keyword per week starting Monday (UTC).
SELECT keyword,
  CAST((floor(date / 86400) - ((floor(date / 86400) + 3) % 7)) * 86400 AS BIGINT) AS week_start,
  count(DISTINCT cityid) AS city_count, count(DISTINCT rid) AS row_count
FROM row_kw GROUP BY 1, 2
