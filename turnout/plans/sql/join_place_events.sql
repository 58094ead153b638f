-- Events at each kept venue of each city keyword.
SELECT k.cityid, k.keyword, k.place_id, e.event_id, e.attending_count
FROM kept k LEFT JOIN cur_events e ON e.place_id = k.place_id
