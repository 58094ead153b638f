-- Activity cities missing from the city dictionary.
SELECT cityid, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM activity WHERE cityid NOT IN (SELECT id FROM cities)
GROUP BY cityid
