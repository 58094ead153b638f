-- Latest fetch per venue; ties by smaller latitude, then longitude, nulls last.
SELECT place_id, name, category, latitude, longitude, fetched_at
FROM places
QUALIFY row_number() OVER (PARTITION BY place_id
  ORDER BY fetched_at DESC, latitude ASC NULLS LAST, longitude ASC NULLS LAST, name DESC NULLS LAST, category DESC NULLS LAST) = 1
