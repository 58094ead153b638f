-- Venues matching a known city's keyword within its radius (brute-force distance join).
SELECT cityid, keyword, place_id, distance_m FROM matches
