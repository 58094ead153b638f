-- Search radius in metres from the area of the current city line.
SELECT id,
       CASE WHEN area IS NULL THEN NULL
            WHEN isnan(area) OR area < 1 THEN 0
            ELSE CAST(floor(sqrt(area)) * 1000 AS INTEGER) END AS radius_m
FROM cities
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
