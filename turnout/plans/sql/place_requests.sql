-- One place-search request per city keyword of a city with coordinates and a radius.
SELECT k.cityid, k.keyword,
  MAP {'type': 'place', 'q': k.keyword,
       'center': CAST(c.latitude AS VARCHAR) || ',' || CAST(c.longitude AS VARCHAR),
       'distance': CAST(c.radius_m AS VARCHAR), 'limit': '50'} AS params
FROM city_kw k JOIN cur_cities c ON c.id = k.cityid
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.radius_m IS NOT NULL
