-- Kept venue ids of each city keyword in rank order, cut into chunks of 50.
SELECT cityid, keyword, CAST((rank - 1) // 50 AS INTEGER) AS chunk_no, list(place_id ORDER BY rank) AS place_ids
FROM kept GROUP BY 1, 2, 3
