-- Attendance per city keyword over the events of its kept venues.
SELECT cityid, keyword, attendance FROM kw_att
