-- Rows loaded more than two days after their date ended, per city.
WITH a AS (SELECT cityid, epoch_us(loaded_at) AS l, (CAST(date AS BIGINT) + 86400) * 1000000 AS e FROM activity)
SELECT cityid, count(*) AS late_rows, max(CAST(floor((l - e) / 1000000) AS BIGINT)) AS max_delay_s
FROM a WHERE l > e + CAST(2 AS BIGINT) * 86400 * 1000000 GROUP BY cityid
