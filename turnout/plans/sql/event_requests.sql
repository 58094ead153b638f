-- One event request per chunk of 50 kept venue ids.
SELECT cityid, keyword, CAST((rank - 1) // 50 AS INTEGER) AS chunk_no,
  MAP {'ids': array_to_string(list(place_id ORDER BY rank), ','),
       'fields': 'events.fields(id,name,attending_count,start_time)'} AS params
FROM kept GROUP BY 1, 2, 3
