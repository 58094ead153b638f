-- Distinct keywords per city after duplicate resolution.
SELECT cityid, keyword FROM city_kw
