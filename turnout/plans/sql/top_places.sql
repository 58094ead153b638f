-- The 50 nearest matches per city keyword.
SELECT cityid, keyword, place_id, distance_m, rank FROM kept
