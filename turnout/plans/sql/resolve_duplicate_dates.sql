-- Every row takes the tag ids of the latest-arrived row of its city and date.
SELECT cityid, date, loaded_at,
       first_value(tagids) OVER (
         PARTITION BY cityid, date ORDER BY loaded_at DESC, tagids DESC NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS tagids
FROM activity
